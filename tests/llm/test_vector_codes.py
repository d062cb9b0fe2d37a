"""Vector codes against codebooks learned with plain Python integers."""

from __future__ import annotations

import math
import random

import pytest

from barlake.llm import vector_codes
from barlake.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double"


def made_vectors(count: int, length: int = 8) -> list[tuple]:
    chance = random.Random(8)
    centres = [[chance.uniform(-1, 1) for _ in range(length)] for _ in range(12)]
    rows = []
    for number in range(count):
        centre = chance.choice(centres)
        rows.append((number * 3 % 1009, [round((c + chance.gauss(0, 0.05)) * 64) / 64 for c in centre], chance.choice([0, 1, None]), "", 0.0))
    return rows


def learned(rows, parts, entries, rounds):
    """Codes by (id, code, error) and the final codebooks."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label, *_ in rows)
    width = len(kept[0][1]) // parts
    cut = [[v[p * width: (p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, books):
            mine = [nearest(x, book)[1] for x in part]
            for k in set(mine):
                members = [x for x, m in zip(part, mine) if m == k]
                book[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(x, book) for x in part] for part, book in zip(cut, books)]
    return [(i, bytes(f[row][1] for f in found), sum(f[row][0] for f in found)) for row, (i, _, _) in enumerate(kept)], books


@pytest.mark.parametrize("entries", [16, 256])
def test_codes_match_plain_integers(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 64)
    rows = made_vectors(300)
    odd = [(5000, None, 1, "", 0.0), (5001, [], 1, "", 0.0), (5002, [0.5] * 7 + [None], 1, "", 0.0), (5003, [0.5] * 4, 1, "", 0.0),
           (-5, [float("nan")] * 8, 1, "", 0.0), (-6, [0.1] * 7 + [float("inf")], None, "", 0.0), (5004, [3e38] * 8, 1, "", 0.0)]
    coded = compress_vectors(spark, spark.createDataFrame([*odd, *rows, rows[0]], SCHEMA).repartition(5), 4, entries, 3)
    expected, books = learned([*rows, rows[0]], 4, entries, 3)
    assert coded.codebooks.tolist() == books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.vectors.collect()) == sorted(expected)
    assert coded.vectors.where("label is null").count() == sum(r[2] is None for r in [*rows, rows[0]])


def test_nothing_to_code(spark):
    for rows in ([], [(1, None, 1, "", 0.0)]):
        coded = compress_vectors(spark, spark.createDataFrame(rows, SCHEMA))
        assert coded.vectors.count() == 0 and len(coded.digest()) == 64


def test_uneven_parts_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark, spark.createDataFrame(made_vectors(3, 6), SCHEMA))
