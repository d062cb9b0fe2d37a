"""The ready-to-run jobs and the pipeline over the smallest tables, whole results against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barlake.llm import queries as q
from tests.llm.test_deduplication import WORD, without_repeats
from tests.llm.test_vector_codes import learned


@pytest.fixture(scope="module")
def documents(small):
    return sorted((r["doc_id"], r["text"] or "") for r in pq.read_table(f"{small}/documents.parquet").to_pylist())


def test_token_files_start_where_earlier_documents_end(spark, small, documents):
    tokenizer, start, expected = Tokenizer.from_file(q.vocabulary_path()), 0, []
    for doc_id, text in documents:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, q.token_file_digests(spark, small).collect())) == expected


def test_digests_of_what_repeats_leave(spark, small, documents):
    expected = []
    for (doc_id, _), (data, gone) in zip(documents, without_repeats([text.encode() for _, text in documents], 200)):
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, q.repeated_bytes_removed(spark, small).collect())) == expected
    found = without_repeats([WORD.findall(text) for _, text in documents], 35)
    expected = [(doc_id, len(words), sum(gone), hashlib.sha256(" ".join(w for w, g in zip(words, gone) if not g).encode()).hexdigest())
                for (doc_id, _), (words, gone) in zip(documents, found)]
    assert sorted(map(tuple, q.repeated_passages_removed(spark, small).collect())) == expected


def test_every_page_is_judged_by_its_longest_rule(spark, small):
    verdicts = {r.page_id: r for r in q.page_url_verdicts(spark, small).collect()}
    pages = pq.read_table(f"{small}/pages.parquet").to_pylist()
    assert len(verdicts) == len(pages)
    for page in pages:
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", page["url"] or "", re.S).groups(default="")
        host = host.encode().lower().decode()
        fits = [rule for rule in q.URL_RULES if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        best = max(fits, key=lambda rule: len(rule[0]) + len(rule[1]), default=None)
        row = verdicts[page["page_id"]]
        assert (row.host, row.path, row.rule) == (host, path, best and best[0] + best[1])
        assert row.verdict == (best[2] if best else "allow")


def test_vector_codes_as_text(spark, small):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in pq.read_table(f"{small}/embeddings.parquet").to_pylist()]
    codes, books = learned([r for r in rows if r[1] and all(x is not None and abs(x) < 1e9 for x in r[1])], 4, 256, 4)
    labels, errors = {r[0]: r[2] for r in rows}, Counter()
    for vec_id, _, error in codes:
        errors[labels[vec_id]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(vec_id, code.hex(), error, errors[labels[vec_id]], digest) for vec_id, code, error in codes]
    assert sorted(map(tuple, q.compressed_vectors(spark, small).collect())) == sorted(expected)


def test_scores_and_components_cover_all_rows(spark, small, documents):
    ids = [doc_id for doc_id, _ in documents]
    for job in (q.near_duplicate_documents, q.toxic_documents, q.document_quality, q.documents_with_pseudonyms):
        assert sorted(r.doc_id for r in job(spark, small).select("doc_id").collect()) == ids, job.__name__
    linked = q.near_duplicate_vectors(spark, small)
    assert linked.where("kept <> (vec_id = component_id) or component_id > vec_id").count() == 0
    assert set(r.doc_id for r in q.benchmark_leaks(spark, small).collect()) <= set(ids)


def test_pipeline_stages_narrow_the_corpus_and_pack_the_rest(spark, small, documents):
    docs, left = spark.read.parquet(f"{small}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns, name
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(after <= before for before, after in zip([{i for i, _ in documents}, *left], left))
    assert left[0] > left[1] and len(left[-1]) > len(documents) // 2
    pieces, filled = corpus_pipeline.run(spark, small).collect(), defaultdict(int)
    assert {p.doc_id for p in pieces} == left[-1]
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= 2048
