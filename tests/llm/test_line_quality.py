"""Line labels against a sum over all labellings, and accuracy on documents that are held out."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa

from barlake.llm.line_quality import FEATURES, LineField, line_features, line_quality, text_lines
from barlake.llm.sequences import text_slices
from tests.llm.texts import SCHEMA, corpus

LABELS = "doc_id long, quality int, toxic int, text string"


def test_lines_of_texts():
    texts = ["", "a\n", "\n\nb", "c d", ""]
    for _, data, offsets in text_slices(pa.array(texts)):
        starts, ends, bounds = text_lines(data, offsets)
        lines = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
        assert [lines[a:b] for a, b in zip(bounds, bounds[1:])] == [text.split("\n") for text in texts]


def test_marginals_match_all_labellings():
    chance = np.random.default_rng(1)
    field = LineField(chance.normal(size=3), chance.normal(size=(2, 2)))
    lines, bounds = chance.normal(size=(9, 3)), np.array([0, 1, 6, 9])
    each, pairs = field.marginals(lines, bounds)
    for start, end in zip(bounds, bounds[1:]):
        good, both, total = np.zeros(end - start), np.zeros((end - start, 2, 2)), 0.0
        for labels in itertools.product((0, 1), repeat=int(end - start)):
            weight = math.exp(sum(lines[start + k] @ field.weights for k, label in enumerate(labels) if label)
                              + sum(field.follows[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for k, (a, b) in enumerate(zip(labels, labels[1:]), 1):
                both[k, a, b] += weight
        np.testing.assert_allclose(each[start:end, 1], good / total)
        np.testing.assert_allclose(pairs[start:end], both / total, atol=1e-12)


def test_many_lines_keep_their_scale():
    field = LineField(np.array([25.0]), np.array([[3.0, -3.0], [-3.0, 3.0]]))
    each, _ = field.marginals(np.where(np.arange(100_000) % 1000 < 500, 1.0, -1.0)[:, None], np.array([0, 100_000]))
    assert np.isfinite(each).all() and each[100, 1] > 0.99 and each[700, 1] < 0.01


def test_features_do_not_depend_on_other_texts():
    texts = [row[1] for row in corpus()]
    together = np.concatenate([line_features(data, offsets)[0] for _, data, offsets in text_slices(pa.array(texts))])
    alone = np.concatenate([line_features(data, offsets)[0] for text in texts for _, data, offsets in text_slices(pa.array([text], pa.string()))])
    assert together.shape[1] == FEATURES and (together == alone).all()


def made_documents(count: int) -> tuple[list[tuple], list[tuple]]:
    """Invented prose labelled good, and invented junk (symbols, shouting, one word over and over) labelled bad."""
    chance = random.Random(6)
    vocabulary = ["".join(chance.choices("abcdeéß", k=chance.randint(2, 8))) for _ in range(300)]
    documents, labels = [], []
    for number in range(count):
        lines = [chance.choices(vocabulary, k=chance.randint(3, 25)) for _ in range(chance.randint(1, 6))]
        bad = chance.random() < 0.3
        if bad:
            spoil = chance.choice([lambda w: w + "$$", str.upper, lambda w: "same"])
            lines[1:] = [[spoil(word) for word in line] for line in lines[1:]] + [[spoil(w) for w in lines[0] * 3]]
        documents.append((number, "\n".join(map(" ".join, lines)), None, 1.0))
        labels.append((number, int(not bad), 0, "clash"))
    return documents, labels


def test_held_out_documents_are_told_apart(spark):
    documents, labels = made_documents(900)
    odd = [(2000, None, None, None), (2001, "", None, None), (None, "a b", None, None), documents[3], documents[3]]
    more = [(None, 1, 0, ""), (2000, None, 0, ""), labels[5]]
    rows = line_quality(spark, spark.createDataFrame([*documents, *odd], SCHEMA), spark.createDataFrame([*labels, *more], LABELS)).collect()
    assert len(rows) == len(documents) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 900]
    truth = {i: quality for i, quality, *_ in labels}
    assert 150 < len(held) < 300
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[2000] == scores[2001]


def test_without_labels_or_documents(spark):
    documents, labels = made_documents(12)
    none = spark.createDataFrame([], LABELS)
    assert len({round(r.score, 9) for r in line_quality(spark, spark.createDataFrame(documents, SCHEMA), none).collect()}) == 1
    assert line_quality(spark, spark.createDataFrame([], SCHEMA), spark.createDataFrame(labels, LABELS)).count() == 0
