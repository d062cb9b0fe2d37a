"""Loads into the bar table: first write wins, reloads insert nothing, rejects stop strict loads.

All answers here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators.daily import daily_ohlcv
from barlake.plans import load, views
from barlake.session import new_table_name, new_work_dir
from barlake.sources import bar_table
from tests.answers import good_body, log_frame, log_rows, record
from tests.frames import assert_same_rows, rows_of

# The golden batch in arrival order: (ticker, date, open, high, low, close, volume, flag).
GOLDEN = [
    ("AAA", "2026-03-20T15:59:00.000Z", 11, 12.5, 10.5, 12, 300, False),
    ("AAA", "2026-03-20T09:30:00.000Z", 10, 11, 9.5, 10.5, 100, False),
    ("AAA", "2026-03-20T09:30:00.000Z", 99, 99, 1, 99, 999, False),
    ("AAA", "2026-03-20T08:00:00.000Z", 10.25, 10.5, 8.5, 9.25, 50, True),
    ("AAA", "2026-03-20T23:30:00-04:00", 12, 13, 11.5, 11.75, 25, None),
    ("AAA", "2026-03-21T00:00:00.000Z", 13, 13.5, 12.5, 13.25, 10, True),
    ("BBB", "2026-03-20T09:30:00.000Z", 200, 201, 199, 200.5, 0.5, False),
]

GOLDEN_DAILY = [
    ("AAA", dt.date(2026, 3, 20), 10.25, 11.75, 13.0, 8.5, 475.0),
    ("AAA", dt.date(2026, 3, 21), 13.0, 13.25, 13.5, 12.5, 10.0),
    ("BBB", dt.date(2026, 3, 20), 200.0, 200.5, 201.0, 199.0, 0.5),
]


def golden_log(spark, prices=GOLDEN):
    first = good_body([record(*r) for r in prices[:4]])
    second = good_body([record(*r) for r in prices[4:]])
    return log_frame(spark, log_rows([first, second]))


@pytest.fixture()
def empty_table(spark):
    name = new_table_name("bars")
    bar_table.ensure_bar_table(spark, name, new_work_dir(spark, "bars"))
    return name


def test_golden_batch_inserts_six_of_seven(spark, empty_table):
    report = load.load_bars(spark, golden_log(spark), empty_table)
    assert (report.status, report.offered, report.inserted, report.rows_after) == ("loaded", 7, 6, 6)
    stored = spark.table(empty_table)
    kept = stored.where((F.col("ticker") == "AAA") & (F.col("timestamp") == dt.datetime(2026, 3, 20, 9, 30)))
    assert kept.select("open").first()[0] == 10.0
    late = stored.where(F.col("timestamp") == dt.datetime(2026, 3, 20, 23, 30)).first()
    assert late.ext_hours is None and late.day == dt.date(2026, 3, 20)
    assert_same_rows(rows_of(daily_ohlcv(stored)), GOLDEN_DAILY)


def test_reload_inserts_nothing_even_with_revised_prices(spark, empty_table):
    load.load_bars(spark, golden_log(spark), empty_table)
    again = load.load_bars(spark, golden_log(spark), empty_table)
    revised = [(t, d, o + 1, h + 1, lo, c, v, e) for t, d, o, h, lo, c, v, e in GOLDEN]
    third = load.load_bars(spark, golden_log(spark, revised), empty_table)
    assert (again.inserted, again.offered, again.rows_before, again.rows_after) == (0, 7, 6, 6)
    assert third.inserted == 0
    assert_same_rows(rows_of(daily_ohlcv(spark.table(empty_table))), GOLDEN_DAILY)


def test_ids_are_distinct_and_above_stored_ids(spark, empty_table):
    load.load_bars(spark, golden_log(spark), empty_table)
    more = [("CCC", "2026-03-23T10:00:00Z", 1, 2, 0.5, 1.5, 10, False)]
    report = load.load_bars(spark, golden_log(spark, more), empty_table)
    ids = [r.id for r in spark.table(empty_table).collect()]
    assert len(set(ids)) == len(ids) == 7
    new = spark.table(empty_table).where(F.col("ticker") == "CCC").first().id
    assert new > report.max_id_before


def test_any_reject_stops_an_all_or_nothing_load(spark, empty_table):
    bad = record("AAA", "2026-03-20T09:31:00Z", 1, 1, 1, None, 1, False)
    log = log_frame(spark, log_rows([good_body([record(*GOLDEN[1]), bad])]))
    report = load.load_bars(spark, log, empty_table, all_or_nothing=True)
    assert (report.status, report.inserted, report.rejected) == ("rejected", 0, 1)
    assert spark.table(empty_table).count() == 0


def test_rejects_are_set_aside_and_the_rest_loads(spark, empty_table):
    bad = record("AAA", "2026-03-20T09:31:00Z", 1, 1, 1, None, 1, False)
    bodies = [good_body([record(*GOLDEN[1]), bad]), '{"error": {"code": "limit", "message": "m"}}']
    path = new_work_dir(spark, "rejects")
    report = load.load_bars(spark, log_frame(spark, log_rows(bodies)), empty_table, reject_path=path)
    assert (report.status, report.inserted) == ("loaded", 1)
    rejects = sorted((r.reason, r.pos) for r in spark.read.parquet(path).collect())
    assert rejects == [("api_error", None), ("null_value", 1)]


def test_empty_batch_is_a_warning_not_an_error(spark, empty_table):
    report = load.load_bars(spark, log_frame(spark, log_rows(['{"meta": {}, "data": []}'])), empty_table)
    assert (report.status, report.inserted) == ("empty", 0)


def test_tickers_differing_in_case_are_two_rows(spark, empty_table):
    recs = [("aaa", "2026-03-20T09:30:00Z", 1, 1, 1, 1, 1, False),
            ("AAA", "2026-03-20T09:30:00Z", 2, 2, 2, 2, 2, False)]
    load.load_bars(spark, golden_log(spark, recs), empty_table)
    assert spark.table(empty_table).count() == 2


def test_view_sees_rows_loaded_after_it_was_created(spark, empty_table):
    views.publish_ohlcv_view(spark, empty_table, view="ohlcv_test")
    assert spark.table("ohlcv_test").count() == 0
    load.load_bars(spark, golden_log(spark), empty_table)
    assert_same_rows(rows_of(spark.table("ohlcv_test")), GOLDEN_DAILY)


def test_create_table_twice_keeps_rows(spark, empty_table):
    load.load_bars(spark, golden_log(spark), empty_table)
    bar_table.ensure_bar_table(spark, empty_table)
    assert spark.table(empty_table).count() == 6


def test_load_ids_are_consecutive_above_the_stored_maximum(spark, empty_table):
    report = load.load_bars(spark, golden_log(spark), empty_table)
    ids = sorted(r.id for r in spark.table(empty_table).collect())
    assert ids == list(range(report.max_id_before + 1, report.max_id_before + 7))
