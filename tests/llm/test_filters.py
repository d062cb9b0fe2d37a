"""Toxicity on held-out rows, benchmark items whole and edited, and pseudonyms. All values here are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barlake.llm.decontamination import benchmark_passages, without_benchmark
from barlake.llm.pseudonyms import pseudonymise_documents
from barlake.llm.toxicity import toxicity_scores, without_toxic
from tests.llm.texts import SCHEMA, corpus


def test_pairs_of_terms_decide_on_held_out_rows(spark):
    chance = random.Random(4)
    words = [f"w{n}" for n in range(60)]
    rows, labels = [], []
    for number in range(1500):
        insult, group = chance.random() < 0.5, chance.random() < 0.5  # made-up stand-ins; toxic only together
        text = chance.sample(words, 12) + ["insultword"] * insult + ["groupname"] * group
        chance.shuffle(text)
        rows.append((number, " ".join(text), None, None))
        labels.append((number, int(insult and group)))
    rows += [(None, None, None, None), (9999, "", None, None)]
    documents, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id long, toxic int")
    scores = toxicity_scores(spark, documents, known).collect()
    truth = dict(labels)
    held = [r for r in scores if r.held_out and r.doc_id in truth]
    assert len(scores) == len(rows) and 200 < len(held) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    kept = without_toxic(spark, documents, known)
    assert kept.columns == documents.columns and kept.count() == sum(r.score < 0.5 for r in scores)
    assert toxicity_scores(spark, documents.limit(0), known.limit(0)).count() == 0


def test_benchmark_items_are_found_whole_and_edited(spark):
    chance = random.Random(8)
    words = ["".join(chance.choices("abcdefg", k=5)) for _ in range(900)]
    items = [" ".join(chance.choices(words, k=n)) for n in (4, 9, 16, 30, 60, 200)]
    edited = items[4].split()
    edited[30] = "changed"
    held = [*items, " ".join(edited), items[3].upper().replace(" ", ", ")]
    rows = [(n, f"{' '.join(chance.choices(words, k=80))} {text} {' '.join(chance.choices(words, k=80))}", None, None) for n, text in enumerate(held)]
    rows += [(100 + r[0], *r[1:]) for r in corpus() if r[0] is not None] + [(None, None, None, None), (900, items[2], None, None)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, " ")], "item_id long, text string")
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(spark, documents, benchmark).collect()}
    assert found == {*((n, n) for n in range(6)), (6, 4), (7, 3), (900, 2)}
    assert without_benchmark(spark, documents, benchmark).count() == len(rows) - 9
    assert benchmark_passages(spark, documents, benchmark.limit(0)).count() == 0


def test_benchmark_items_match_in_any_case(spark):
    item = "Which River runs through Åbo, Turku and the Old Market before it reaches the Baltic Sea in FINLAND today?"  # made up
    documents = spark.createDataFrame([(1, f"so: {item} yes"), (2, item.lower()), (3, item.upper())], "doc_id long, text string")
    found = benchmark_passages(spark, documents, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, round(r.similarity, 6)) for r in found) == [(1, 7, 1.0), (2, 7, 1.0), (3, 7, 1.0)]


def test_every_edited_item_that_keeps_enough_shingles_is_found(spark):
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(5000)]
    items = [chance.sample(words, size) for size in (3, 6, 8, *[30] * 60, *[59] * 60)]
    rows = []
    for number, item in enumerate(items):
        edited = list(item)
        for k in range(len(item) // 29):  # one changed word costs 5 shingles: 5 of 26, or 10 of 55
            edited[(2 * k + 1) * len(item) // (2 * (len(item) // 29))] = "changed"
        rows.append((number, " ".join([*chance.sample(words, 50), *edited, *chance.sample(words, 50)])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(n, n, 50) for n in range(len(items))}


def test_what_is_found_does_not_depend_on_the_benchmarks_layout(spark):
    chance = random.Random(12)
    words = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(3000)]
    shared = chance.sample(words, 12)  # half of every third item: common among the items, so it weighs little
    items = [[*(shared if n % 3 == 0 else chance.sample(words, 12)), *chance.sample(words, 12)] for n in range(240)]
    rows = []
    for number, item in enumerate(items):
        edited = list(item)
        edited[chance.choice((2, 21))] = "changed"
        rows.append((number, " ".join([*chance.sample(words, 20), *edited])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    results = [sorted(map(tuple, benchmark_passages(spark, documents, benchmark.repartition(parts)).select(
        "doc_id", "item_id", F.round("similarity", 9)).collect())) for parts in (1, 23)]
    assert results[0] == results[1] == sorted(expected_passages(rows, items))


def expected_passages(rows, items, size=5):
    """Weighted share of each item's shingles in each whole text; every text here holds an item in one stretch at most."""
    def runs(words):
        return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)}

    known = [runs(item) for item in items]
    held = Counter(run for one in known for run in one)
    for number, text in rows:
        mine = runs(text.split())
        for item, one in enumerate(known):
            weight = {run: math.log1p(len(items) / held[run]) for run in one}
            share = sum(weight[run] for run in one & mine) / sum(weight.values())
            if share >= 0.8:
                yield number, item, round(share, 9)


@pytest.fixture
def hidden(spark):
    texts = ["Call +1 (017) 555-7713 or card 4532015112830366, 4532 0151 1283 0366.", "again 4532015112830366 at 10.0.0.7 on 2021-03-05",
             "not a card 4532015112830367, not an address 300.1.1.1, no date 2021-13-45, sum 12345", "jane.doe@mail.example.com", None, "", "plain  text\n"]
    rows = [(n, text, "kept", 2.0) for n, text in enumerate(texts)]
    return texts, pseudonymise_documents(spark, spark.createDataFrame(rows, SCHEMA), "key").orderBy("doc_id").collect()


def test_pseudonyms_keep_format_validity_and_links(hidden):
    texts, rows = hidden
    out = [row.text for row in rows]
    assert out[2] == texts[2] and out[4:] == texts[4:] and {row.row_key for row in rows} == {"kept"}
    assert re.sub(r"\d", "9", out[0]) == re.sub(r"\d", "9", texts[0]) and "555-7713" not in out[0]
    card = re.search(r"card (\d{16}), (\d{4} \d{4} \d{4} \d{4})\.", out[0])
    assert card[1] != "4532015112830366" and card[1] == card[2].replace(" ", "") and f"again {card[1]} at" in out[1]
    digits = [int(d) for d in reversed(card[1])]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"again \d{16} at \d+\.\d+\.\d+\.\d+ on \d{4}-\d\d-\d\d", out[1]) and "10.0.0.7" not in out[1]
    assert re.fullmatch(r"user\.[0-9a-f]{12}@mail\.example\.com", out[3])


def test_dates_with_slashes_are_hidden_in_either_order(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(366)]  # made-up dates
    texts = [f"{day:%d/%m/%Y}" for day in days] + [f"{day:%m/%d/%Y}" for day in days if day.day > 12] + ["13/32/2020", "02/30/2021"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [row.text for row in pseudonymise_documents(spark, rows, "key").orderBy("doc_id").collect()]
    assert out[-2:] == texts[-2:] and len(set(out)) == len(texts)
    assert sum(a == b for a, b in zip(texts[:-2], out)) <= 1
    assert all(datetime.strptime(text, "%d/%m/%Y") for text in out[:366])
    assert all(datetime.strptime(text, "%m/%d/%Y").day > 12 for text in out[366:-2])


def test_less_common_formats_are_hidden_and_stay_valid(spark):
    texts = ["at 1987-03-05T00:00:00Z.", "on 3/5/1987", "on 03/05/1987", "on 3/25/1987", "0/5/2021 2/30/2021",  # made-up values
             "call +33 6 12 34 56 78 now", "call +44 20 7946 0958", "id 123-45-6789", "id 665-99-9999, id 667-01-0001", "666-12-3456 123-00-6789 900-12-3456"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [row.text for row in pseudonymise_documents(spark, rows, "key").orderBy("doc_id").collect()]
    assert [n for n in range(len(texts)) if out[n] == texts[n]] == [4, 9]
    assert datetime.strptime(out[0], "at %Y-%m-%dT00:00:00Z.")
    assert datetime.strptime(out[1], "on %d/%m/%Y") == datetime.strptime(out[2], "on %d/%m/%Y")
    assert "/0" not in out[1] and " 0" not in out[1] and len(out[2]) == len(texts[2])
    assert datetime.strptime(out[3], "on %m/%d/%Y").day > 12
    assert out[5].startswith("call +33 ") and out[6].startswith("call +44 ")
    assert all(re.sub(r"\d", "9", out[n]) == re.sub(r"\d", "9", texts[n]) for n in (5, 6, 7, 8))
    for area, group, serial in re.findall(r"(\d{3})-(\d\d)-(\d{4})", out[7] + out[8]):
        assert 1 <= int(area) <= 899 and int(area) != 666 and int(group) and int(serial)


def test_permutation_has_no_collisions(spark):
    from pyspark.sql import functions as F

    from barlake.llm.pseudonyms import permuted
    moved = spark.range(1000).select(permuted(F.col("id"), F.lit(25), F.lit(40), "key", "test").alias("other"))
    assert moved.agg(F.count_distinct("other"), F.min("other"), F.max("other")).first() == (1000, 0, 999)
