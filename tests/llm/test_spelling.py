"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from barlake.llm import spelling
from barlake.llm.spelling import spelling_variants, text_words
from tests.llm.texts import SCHEMA, corpus


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(occurrences, least_length, least_count, times):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    top = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in top.items() if n[v] >= times * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None


def misspelled(seed: int) -> list[str | None]:
    """Made-up words with invented slips, some of them slips of slips, and null and empty words."""
    chance = random.Random(seed)
    words = ["".join(chance.choice(["ab", "ba", "é", "ÿa", "c", "ab"]) for _ in range(chance.randint(3, 9))) for _ in range(60)]
    rows = [None, "", "short"]
    for word in words:
        count = chance.choice([200, 400, 900])
        while count >= 3:
            rows += [word] * count
            at = chance.randrange(len(word))
            word = word[:at] + chance.choice(["", "z", "é", word[at] * 2]) + word[at + 1:]
            count //= chance.choice([4, 5, 7])
    return rows


@pytest.mark.parametrize(("common", "part"), [(50, 4096), (1, 3)])
def test_variants_match_all_pairs(spark, monkeypatch, common, part):
    monkeypatch.setattr(spelling, "COMMON", common)
    monkeypatch.setattr(spelling, "LIST_PART", part)
    rows = misspelled(4)
    frame = spark.createDataFrame([(w, 1, "x") for w in rows], "word string, n int, gram string")
    found = [tuple(r) for r in spelling_variants(spark, frame, 6, 5, 5).collect()]
    wanted = list(expected(rows, 6, 5, 5))
    assert sorted(found) == sorted(wanted)
    assert any(form and root != form for _, form, root, *_ in wanted)  # a slip of a slip


def test_short_words_and_low_counts(spark):
    rows = ["abcd", "abce", "bcd", "abcde", "abcde", "abcde", "xabcd"]
    frame = spark.createDataFrame([(w,) for w in rows], "word string")
    assert sorted(map(tuple, spelling_variants(spark, frame, 4, 1, 2).collect())) == sorted(expected(rows, 4, 1, 2))
    with pytest.raises(ValueError):
        spelling_variants(spark, frame, 3)


def test_words_of_whole_texts(spark):
    rows = [*corpus(), (900, "It's Éa-ÀB×÷ÿ naïve ŒUVRE", None, None)]
    found = Counter(tuple(r) for r in text_words(spark.createDataFrame(rows, SCHEMA), 2).collect())
    lower = {letter: letter + 32 for letter in range(65, 91)}
    wanted = Counter((r[0], w.translate(lower)) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]{2,}", r[1] or ""))
    assert found == wanted


def test_no_words(spark):
    assert spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0
