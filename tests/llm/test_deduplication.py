"""Near duplicates and repeated strings against brute force over every pair and every window."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from barlake.llm import jaccard_join
from barlake.llm.jaccard_join import one_of_each_group, similar_documents
from barlake.llm.repeats import repeated_windows
from barlake.llm.scratch import Scratch, join_spread
from barlake.llm.substring_dedup import remove_repeated_passages
from barlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import SCHEMA, corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {letter: letter + 32 for letter in range(65, 91)}


def sorted_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def components(rows, size, percent):
    sets = []
    for row in rows:
        words = WORD.findall((row[1] or "").translate(ASCII_LOWER))
        runs = {tuple(words[i: i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return sets, group


def without_repeats(sequences, length):
    seen = Counter(tuple(s[i: i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i: i + length])] > 1:
                gone[i: i + length] = [True] * length
        yield s, gone


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 2), (5, 80, jaccard_join.BLOCK)])  # small blocks split every tile
def test_similar_documents_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "LEADER_ROUNDS", 1 if block == 2 else jaccard_join.LEADER_ROUNDS)
    rows = corpus()
    sets, group = components(rows, size, percent)
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group)]
    assert sorted_rows(similar_documents(spark, spark.createDataFrame(rows, SCHEMA), size, percent).collect()) == sorted_rows(expected)


def test_one_row_of_each_group_stays(spark):
    rows = corpus()
    sets, group = components(rows, 5, 80)
    kept = one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "row_key", "score"]
    blank = sum(not s for s in sets)
    assert kept.count() == blank + len({g for g, s in zip(group, sets) if s})


@pytest.mark.parametrize("length", [24, 200])
def test_repeated_bytes_match_every_window(spark, length):
    rows = corpus()
    expected = []
    for row, (data, gone) in zip(rows, without_repeats([(r[1] or "").encode() for r in rows], length)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((row[0], bytearray(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    assert sorted_rows(remove_repeated_bytes(spark, spark.createDataFrame(rows, SCHEMA), length).collect()) == sorted_rows(
        (a, bytes(b), *rest) if isinstance(spark.createDataFrame([(b"",)], "b binary").first()[0], bytes) else (a, b, *rest)
        for a, b, *rest in expected)


@pytest.mark.parametrize("length", [6, 35])
def test_repeated_passages_match_every_window(spark, length):
    rows = corpus()
    found = without_repeats([WORD.findall(r[1] or "") for r in rows], length)
    expected = [(row[0], " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
                for row, (words, gone) in zip(rows, found)]
    assert sorted_rows(remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), length).collect()) == sorted_rows(expected)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (similar_documents, one_of_each_group, remove_repeated_bytes, remove_repeated_passages):
        assert operator(spark, empty).count() == 0


def test_texts_with_the_same_hash_keep_their_own_cuts(spark):
    repeated = "a b c d e f g h"
    rows = [(1, 5, f"x {repeated}"), (2, 5, f"{repeated} y z"), (3, 5, "nothing of the kind is in here")]
    texts = spark.createDataFrame(rows, "doc long, row_key long, text string")
    found = repeated_windows(Scratch(spark, "windows"), texts, "words", 8, cuts=(1,)).collect()
    assert {(r.doc, span.start, span.windows) for r in found for span in r.spans} == {(1, 1, 1), (2, 0, 1)}


def test_frequent_keys_are_joined_like_others(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 700) as key", "id as value")
    keys = rows.groupBy("key").count().withColumnRenamed("count", "members").where("key % 5 <> 1").selectExpr("*", "key * 2 as twice")
    for most in (2, 100, 10**6):
        assert sorted_rows(join_spread(rows, keys, ["key"], most).collect()) == sorted_rows(rows.join(keys.drop("members"), "key").collect())
    assert join_spread(rows, keys.limit(0), ["key"]).isEmpty()
