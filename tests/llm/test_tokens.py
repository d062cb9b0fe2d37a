"""Token files and packing: exact round trips of every text's ids."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barlake.llm.packing import best_fit, pack_documents
from barlake.llm.queries import vocabulary_path
from barlake.llm.token_files import build_levels, write_token_files
from barlake.llm.token_ids import TextEncoder, read_vocabulary
from tests.llm.texts import SCHEMA, corpus


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    encoder = TextEncoder(read_vocabulary(vocabulary_path()))
    odd = ["", " ", "a  \n b", "x \n y \t\tz\n\n", "don't  stop\x1cnow\xa0 ok ", "\n\n \nA", "日本 語　テ", "12ab!!?\r\n q", "a\n b"]
    odd += ["<|endoftext|>", "<|endoftext|> first, then more", "in the<|endoftext|>middle, twice <|endoftext|> here", "last <|endoftext|>", "<|endoftext"]
    for text in [*odd, *[row[1] or "" for row in corpus()]]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("<|endoftext|>") in np.frombuffer(encoder.encode("a <|endoftext|> b"), "<u4")


def test_every_document_is_read_back_by_key(spark, tokenizer):
    rows = corpus()
    files = write_token_files(spark, spark.createDataFrame(rows, SCHEMA), vocabulary_path(), end_id=2)
    back = files.read(files.look_up(files.documents.select("doc_id", "copy"))).collect()
    expected = sorted((repr(r[0]), tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    assert sorted((repr(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in back) == expected
    unknown = spark.range(10**6, 10**6 + 500).selectExpr("id as doc_id", "0 as copy")
    assert files.look_up(unknown).count() == 0
    assert write_token_files(spark, spark.createDataFrame([], SCHEMA), vocabulary_path()).documents.count() == 0


def test_ids_lie_on_the_file_system_that_spark_means(spark):
    files = write_token_files(spark, spark.createDataFrame([(1, "a b", None, None)], SCHEMA), vocabulary_path())
    assert files.folder.startswith("file:///")  # the tests' shared folder is given without a scheme


def test_keys_with_equal_codes_are_refused():
    with pytest.raises(ValueError, match="share their code"):
        build_levels(np.array([5, 9, 5], dtype=np.uint64))


def test_packing_is_whole_gapless_and_tight(spark, tokenizer):
    rows = corpus()
    pieces = pack_documents(spark, spark.createDataFrame(rows, SCHEMA), vocabulary_path(), capacity=256, end_id=0).collect()
    expected = []
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected += [(row[0], k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(p)[:5] for p in pieces), key=repr) == sorted(expected, key=repr)
    end = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == end.get(piece.sequence_id, 0)
        end[piece.sequence_id] = piece.offset + piece.length
    assert max(end.values()) <= 256 and len(end) <= 1.02 * sum(end.values()) / 256 + 1


def test_groups_merge_what_they_hand_on(spark, monkeypatch):
    from barlake.llm import packing
    monkeypatch.setattr(packing, "GROUP_ITEMS", 10)
    pieces = packing.pack_documents(spark, spark.createDataFrame(corpus(), SCHEMA), vocabulary_path(), capacity=256).collect()
    end = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == end.get(piece.sequence_id, 0)
        end[piece.sequence_id] = piece.offset + piece.length
    assert max(end.values()) <= 256 and len(end) <= 1.1 * sum(end.values()) / 256 + 1


def test_best_fit_leaves_no_two_half_empty_bins():
    _, _, filled = best_fit(np.random.default_rng(2).integers(1, 101, 500), 100)
    assert np.count_nonzero(filled <= 50) <= 1 and os.environ["TOKENIZER_DIR"]
