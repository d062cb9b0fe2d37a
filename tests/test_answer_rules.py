"""Classification of answers and records, case by case.

All bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators import responses
from tests.answers import good_body, log_frame, log_rows, record

GOOD = record("AAA", "2026-03-20T09:30:00.000Z", 10, 11, 9.5, 10.5, 100, False)

ANSWER_CASES = [
    ("transport", None, ("transport_error", None, "timeout")),
    ("not json", "{bad", ("malformed_json", None, None)),
    ("empty text", "", ("malformed_json", None, None)),
    ("html", "<html><body>busy</body></html>", ("malformed_json", None, None)),
    ("bare nan", '{"meta": {}, "data": [{"ticker": "AAA", "x": NaN}]}', ("malformed_json", None, None)),
    ("repeated key", '{"meta": {}, "meta": {}, "data": []}', ("malformed_json", None, None)),
    ("truncated", good_body([GOOD])[:-5], ("malformed_json", None, None)),
    ("text after the document", good_body([GOOD]) + " trailing", ("malformed_json", None, None)),
    ("two documents", good_body([GOOD]) + '{"error": 1}', ("malformed_json", None, None)),
    ("stray bracket", good_body([GOOD]) + "]", ("malformed_json", None, None)),
    ("space around", f" {good_body([GOOD])}\n", None),
    ("api error", '{"error": {"code": "limit", "message": "m"}}', ("api_error", "limit", "m")),
    ("api error beside data", '{"error": {"code": "limit", "message": "m"}, "meta": {}, "data": []}',
     ("api_error", "limit", "m")),
    ("null error", '{"error": null}', ("api_error", None, None)),
    ("no meta", '{"data": []}', ("bad_envelope", None, None)),
    ("no data", '{"meta": {}}', ("bad_envelope", None, None)),
    ("null data", '{"meta": {}, "data": null}', ("bad_envelope", None, None)),
    ("object data", '{"meta": {}, "data": {}}', ("bad_envelope", None, None)),
    ("top array", "[1, 2]", ("bad_envelope", None, None)),
    ("empty batch", '{"meta": {}, "data": []}', None),
    ("null meta", '{"meta": null, "data": []}', None),
]


@pytest.mark.parametrize("name,body,expected", ANSWER_CASES, ids=[c[0] for c in ANSWER_CASES])
def test_answer_reason(spark, name, body, expected):
    rows = log_rows([body], errors={0: "timeout"} if body is None else None)
    got = responses.response_errors(log_frame(spark, rows)).collect()
    if expected is None:
        assert got == []
    else:
        assert [(r.reason, r.code, r.detail) for r in got] == [expected]


def _rec(**data_overrides):
    rec = record("AAA", "2026-03-20T09:30:00.000Z", 10, 11, 9.5, 10.5, 100, False)
    for key, value in data_overrides.items():
        if value == "<drop>":
            rec["data"].pop(key)
        else:
            rec["data"][key] = value
    return rec


RECORD_CASES = [
    ("missing volume", _rec(volume="<drop>"), ("missing_field", "volume")),
    ("missing flag", _rec(is_extended_hours="<drop>"), ("missing_field", "is_extended_hours")),
    ("null open", _rec(open=None), ("null_value", "open")),
    ("text open", _rec(open="abc"), ("bad_type", "open")),
    ("bool close", _rec(close=True), ("bad_type", "close")),
    ("text flag", _rec(is_extended_hours="yes"), ("bad_type", "is_extended_hours")),
    ("junk date", {**GOOD, "date": "junk"}, ("bad_type", "date")),
    ("year only", {**GOOD, "date": "2026"}, ("bad_type", "date")),
    ("no such day", {**GOOD, "date": "2025-02-30T10:00:00"}, ("bad_type", "date")),
    ("year 0000", {**GOOD, "date": "0000-01-01T10:00:00"}, ("bad_type", "date")),
    ("line break after date", {**GOOD, "date": "2026-03-20T09:30:00\n"}, ("bad_type", "date")),
    ("number ticker", {**GOOD, "ticker": 3}, ("bad_type", "ticker")),
    ("null data", {"ticker": "AAA", "date": "2026-03-20T09:30:00Z", "data": None}, ("null_value", "data")),
    ("text data", {"ticker": "AAA", "date": "2026-03-20T09:30:00Z", "data": "s"}, ("bad_type", "data")),
    ("no ticker", {k: v for k, v in GOOD.items() if k != "ticker"}, ("missing_field", "ticker")),
    ("missing beats null", {"date": GOOD["date"], "data": {**GOOD["data"], "open": None}},
     ("missing_field", "ticker")),
    ("null beats type", {**GOOD, "ticker": None, "data": {**GOOD["data"], "open": "x"}},
     ("null_value", "ticker")),
    ("not an object", 5, ("bad_type", None)),
    ("null flag passes", _rec(is_extended_hours=None), None),
    ("high below low passes", _rec(high=1, low=2), None),
    ("extra keys pass", {**GOOD, "extra": 1, "data": {**GOOD["data"], "trade_count": 3}}, None),
    ("zero volume passes", _rec(volume=0), None),
    ("offset date passes", {**GOOD, "date": "2026-03-20T23:30:00-04:00"}, None),
    ("space date passes", {**GOOD, "date": "2026-03-20 23:30:00"}, None),
]


@pytest.mark.parametrize("name,rec,expected", RECORD_CASES, ids=[c[0] for c in RECORD_CASES])
def test_record_reason(spark, name, rec, expected):
    log = log_frame(spark, log_rows([good_body([GOOD, rec])]))
    got = [(r.pos, r.reason, r.field) for r in responses.invalid_bars(log).collect()]
    assert got == ([] if expected is None else [(1, *expected)])


def test_flatten_lifts_json_values_without_validation(spark):
    body = good_body([
        record(" aaa", "2026-03-20T09:30:00.000Z", 10, "11", 9.5, None, 100, None),
        5,
    ])
    rows = responses.flatten_bars(log_frame(spark, log_rows([body]))).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [
        (1000, 0, " aaa", "2026-03-20T09:30:00.000Z", 10.0, None, 9.5, None, 100.0, None),
        (1000, 1, None, None, None, None, None, None, None, None),
    ]


def test_conform_reads_wall_clock_and_keeps_null_flag(spark):
    body = good_body([
        record("AAA", "2026-03-20T23:30:00-04:00", 12, 13, 11.5, 11.75, 25, None),
        record("AAA", "2026-03-20T09:30:00.123456789Z", 1, 1, 1, 1, 1, True),
    ])
    rows = responses.conform_bars(log_frame(spark, log_rows([body]))).orderBy("pos").collect()
    assert rows[0].timestamp == dt.datetime(2026, 3, 20, 23, 30)
    assert rows[0].ext_hours is None
    assert rows[1].timestamp == dt.datetime(2026, 3, 20, 9, 30, 0, 123456)


def test_copies_of_log_rows_count_once(spark):
    rows = log_rows([good_body([GOOD, _rec(volume="<drop>")])])
    log = log_frame(spark, rows + rows)
    assert responses.flatten_bars(log).count() == 2
    assert responses.invalid_bars(log).count() == 1
    assert responses.conform_bars(log).count() == 1
    summary = responses.response_summary(log).collect()
    assert [(r.records, r.bad_records, r.missing_field) for r in summary] == [(2, 1, 1)]


def test_regular_records_are_typed_in_one_step_and_odd_ones_checked_in_full(spark):
    from pyspark.sql import functions as F

    from barlake.functions import json_doc as J

    # Made-up records: the first two are regular, the others look valid to a reader that converts types.
    numbers = '"open": 1.5, "high": 2, "low": 1, "close": 1.5'
    fields = [
        ('"AAA"', '"2026-03-20T10:00:00Z"', f'{numbers}, "volume": 0, "is_extended_hours": null'),
        ('"AAA"', '"2026-03-20 10:01:00"', f'{numbers}, "volume": 7, "is_extended_hours": true'),
        ("12", '"2026-03-20T10:02:00Z"', f'{numbers}, "volume": 7, "is_extended_hours": true'),
        ('"AAA"', '"2026-03-20T10:03:00Z"', f'{numbers}, "volume": "NaN", "is_extended_hours": true'),
        ('"AAA"', '"2026-03-20T10:04:00Z"', f'{numbers}, "volume": 7, "is_extended_hours": "true"'),
        ('"AAA"', '"2026-03-20T10:05:00Z"', f'{numbers}, "volume": 7'),
        ('"aaa"', '"2026-03-20T10:06:00Z"', f'{numbers}, "volume": -0.0, "is_extended_hours": false'),
    ]
    bodies = [f'{{"meta": {{}}, "data": [{{"ticker": {t}, "date": {d}, "data": {{{v}}}}}]}}' for t, d, v in fields]
    log = log_frame(spark, log_rows(bodies))
    typed = log.select("response_id", J.typed_answer(F.col("body")).alias("a")).select("response_id", F.col("a.data")[0].alias("r"))
    quick = {r[0] - 1000 for r in typed.where(J.quick_bar(F.col("r")).isNotNull()).select("response_id").collect()}
    assert {0, 1} <= quick and not quick & {2, 3, 4, 5, 6}
    found = {r["response_id"] - 1000: r for r in responses.staged_answers(log).collect()}
    assert {i: (r["bad_reason"], r["bad_field"]) for i, r in found.items()} == {
        0: (None, None), 1: (None, None), 2: ("bad_type", "ticker"), 3: ("bad_type", "volume"),
        4: ("bad_type", "is_extended_hours"), 5: ("missing_field", "is_extended_hours"), 6: (None, None)}
    assert [found[i]["ext_hours"] for i in (0, 1, 6)] == [None, True, False]
    assert [str(found[i]["volume"]) for i in (0, 1, 6)] == ["0.0", "7.0", "0.0"]


def test_an_odd_record_leaves_the_others_of_its_answer_typed_in_one_step(spark):
    from pyspark.sql import functions as F

    from barlake.functions import json_doc as J

    # Made-up answers: odd values between regular records, then elements that are no objects.
    odd = [_rec(open="x"), _rec(high=[1, {"data": []}]), _rec(volume={"data": [1]}), {**GOOD, "data": [GOOD, GOOD]}, None]
    bodies = [good_body([GOOD, *odd, {**GOOD, "ticker": "BBB"}]), good_body([GOOD, 5, GOOD]), good_body([GOOD, [GOOD, GOOD], GOOD])]
    log = log_frame(spark, log_rows(bodies))
    read = responses.parse_responses(log).select("response_id", "data", J.typed_answer(F.col("body")).alias("typed"))
    records = read.select("response_id", F.posexplode(J.typed_records(F.col("typed"), F.size("data"))).alias("pos", "r"))
    quick = {(r[0] - 1000, r[1]) for r in records.where(J.quick_bar(F.col("r")).isNotNull()).select("response_id", "pos").collect()}
    assert {(0, 0), (0, 6)} <= quick <= {(0, 0), (0, 6), (1, 0), (1, 2), (2, 0), (2, 2)}
    found = {(r["response_id"] - 1000, r["pos"]): (r["ticker"], r["bad_reason"], r["bad_field"]) for r in responses.staged_answers(log).collect()}
    assert found == {
        (0, 0): ("AAA", None, None), (0, 1): (None, "bad_type", "open"), (0, 2): (None, "bad_type", "high"),
        (0, 3): (None, "bad_type", "volume"), (0, 4): (None, "bad_type", "data"), (0, 5): (None, "bad_type", None),
        (0, 6): ("BBB", None, None), (1, 0): ("AAA", None, None), (1, 1): (None, "bad_type", None), (1, 2): ("AAA", None, None),
        (2, 0): ("AAA", None, None), (2, 1): (None, "bad_type", None), (2, 2): ("AAA", None, None)}


def test_records_are_checked_without_copying_all_of_data(spark):
    log = log_frame(spark, log_rows([good_body([GOOD, 5]), good_body([]), "{bad"]))
    parsed = responses.parse_responses(log)
    assert [r["elements"] for r in parsed.orderBy("response_id").select("elements").collect()] == [2, 0, None]
    plan = responses.staged_answers(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrayType(BooleanType" in plan and "ArrayType(VariantType" not in plan
