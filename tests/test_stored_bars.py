"""Jobs that add to the stored bars, file layouts, and rules for odd values.

Answers and bars built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import http.client
import urllib.request

import pytest
from pyspark.sql import functions as F

from barlake import queries as q
from barlake.__main__ import main
from barlake.functions.calendar import utc_text
from barlake.functions.text import canonical_ticker
from barlake.operators import analytics, quality
from barlake.operators.daily import daily_ohlcv
from barlake.plans import load, views
from barlake.schema import BAR_SCHEMA
from barlake.session import new_table_name, new_work_dir, scoped_conf
from barlake.sources import bar_table, rest, tables
from tests.answers import good_body, log_frame, log_rows, record
from tests.frames import assert_same_rows, rows_of

NAN = float("nan")


@pytest.fixture(scope="module")
def expected(spark, small):
    """Stored bars, and what a load of all answers adds to them, worked out in plain Python."""
    stored = tables.stored_bars(spark, small).collect()
    taken = {(r.ticker, r.timestamp) for r in stored}
    fresh = {}
    rows = load.candidates_from(load.parsed_once(tables.api_responses(spark, small))).collect()
    for row in sorted(rows, key=lambda r: (r.fetched_at, r.response_id, r.pos)):
        if (row.ticker, row.timestamp) not in taken:
            fresh.setdefault((row.ticker, row.timestamp), row)
    offered = len({(r.response_id, r.pos) for r in rows})
    return {"stored": stored, "fresh": fresh, "offered": offered}


def test_new_bars_get_distinct_ids_above_the_stored_ones(spark, small, expected):
    rows = q.assign_ids(spark, small).collect()
    assert {(r.ticker, r.timestamp) for r in rows} == set(expected["fresh"])
    assert len({r.id for r in rows}) == len(rows)
    assert min(r.id for r in rows) > max(r.id for r in expected["stored"])


def test_second_load_of_the_same_answers_adds_nothing(spark, small, expected):
    before, added = len(expected["stored"]), len(expected["fresh"])
    assert [tuple(r) for r in q.reload_audit(spark, small).orderBy("load").collect()] == [
        (1, before, expected["offered"], added, before + added),
        (2, before + added, expected["offered"], 0, before + added)]


def test_view_and_table_hold_the_stored_bars(spark, small, expected):
    assert_same_rows(rows_of(q.ohlcv_view(spark, small)), rows_of(daily_ohlcv(tables.stored_bars(spark, small))))
    scanned = q.bar_table_scan(spark, small)
    assert_same_rows(rows_of(scanned.select("id", "ticker", "timestamp")),
                     [(r.id, r.ticker, r.timestamp) for r in expected["stored"]])


def test_one_run_is_ingested_whole_or_not_at_all(spark, small, expected):
    row = q.ingest_run(spark, small).first()
    log = tables.api_responses(spark, small)
    assert row.run_id == min(r.run_id for r in log.select("run_id").collect())
    counts = load.batch_counts(log.where(F.col("run_id") == row.run_id))
    assert row.rows_before == len(expected["stored"]) and row.rows_after == row.rows_before + row.inserted
    assert row.offered == (0 if counts["rejected"] else counts["valid_records"])


def test_command_line_loads_into_a_lasting_table(spark, small, tmp_path, capsys):
    location = str(tmp_path / "bars")
    main(["load_into", small, "--table", location, "--show", "1"])
    first = spark.read.parquet(location).count()
    spark.sql("DROP TABLE bars")  # a new session does not know the table; its files stay
    main(["load_into", small, "--table", location, "--show", "1"])
    assert first > 0 and spark.read.parquet(location).count() == first
    rejected = load.batch_counts(tables.api_responses(spark, small))["rejected"]
    aside = spark.read.parquet(f"{location}-rejects").groupBy("load").count().collect()
    assert rejected > 0 and [r["count"] for r in aside] == [rejected, rejected]
    assert spark.sql("SELECT * FROM ohlcv").count() == daily_ohlcv(spark.table("bars")).count()
    spark.sql("DROP VIEW ohlcv")
    spark.sql("DROP TABLE bars")


def test_a_stored_view_is_found_behind_a_temporary_one(spark, small):
    name = new_table_name("bars")
    bar_table.copy_into_new_table(spark, tables.stored_bars(spark, small).limit(20), name, new_work_dir(spark, "bars"))
    view = new_table_name("daily")
    spark.range(3).createOrReplaceTempView(view)  # would be found first
    expected = rows_of(daily_ohlcv(spark.table(name)))
    assert_same_rows(rows_of(views.publish_ohlcv_view(spark, name, view, lasting=True)), expected)
    for session in (spark, spark.newSession()):
        assert_same_rows(rows_of(session.table(view)), expected)
    spark.sql(f"DROP VIEW {view}")


def test_a_heavy_day_is_written_by_several_tasks(spark):
    name, location = new_table_name("bars"), new_work_dir(spark, "bars")
    bar_table.ensure_bar_table(spark, name, location)
    start = F.lit("2026-03-20").cast("timestamp_ntz")
    bars = spark.range(0, 200_000, 1, 8).select(
        "id", F.concat(F.lit("T"), F.col("id").cast("string")).alias("ticker"), start.alias("timestamp"),
        *[F.rand(3).alias(c) for c in ("open", "high", "low", "close", "volume")], F.lit(False).alias("ext_hours"))
    with scoped_conf(spark, spark__sql__adaptive__advisoryPartitionSizeInBytes="1m"):
        bar_table.append_rows(bar_table.to_table_rows(bars), name)
    assert len(glob.glob(f"{location}/day=2026-03-20/*.parquet")) > 1
    assert spark.table(name).count() == 200_000


def test_a_copied_bad_answer_is_set_aside_once(spark):
    name, path = new_table_name("bars"), new_work_dir(spark, "rejects")
    bar_table.ensure_bar_table(spark, name, new_work_dir(spark, "bars"))
    bad_record = good_body([record("AAA", "2026-03-20T09:31:00Z", 1, 1, 1, None, 1, False)])
    log = log_frame(spark, log_rows(["{cut off", bad_record]))
    for batch in (0, 1, 1):
        load.load_bars(spark, log, name, reject_path=path, batch_id=batch)
    assert sorted(r.reason for r in spark.read.parquet(path).collect()) == ["malformed_json", "null_value"]


def test_utc_text_when_clocks_go_back(spark):
    frame = spark.createDataFrame([(dt.datetime(2025, 11, 2, 6, 30, tzinfo=dt.timezone.utc),), (None,)], "t timestamp")
    with scoped_conf(spark, spark__sql__session__timeZone="America/New_York"):
        assert [r[0] for r in frame.select(utc_text(F.col("t"), "yyyy-MM-dd HH:mm:ss")).collect()] == ["2025-11-02 06:30:00", None]


def test_no_ticker_is_stale_in_an_empty_table(spark):
    assert analytics.stale_tickers(spark.createDataFrame([], BAR_SCHEMA), None).collect() == []


def test_nan_hides_only_its_own_comparisons(spark):
    when = dt.datetime(2026, 3, 20, 9, 30)
    bars = spark.createDataFrame([(1, "AAA", when, 1.0, NAN, 2.0, 2.0, 5.0, False), (2, "AAA", when, NAN, 3.0, 2.0, 2.0, 5.0, False)],
                                 "id long, ticker string, timestamp timestamp_ntz, open double, high double, low double, "
                                 "close double, volume double, ext_hours boolean")
    assert {r.id: r.problems for r in quality.implausible_bars(bars).collect()} == {1: ["nan", "open_outside"], 2: ["nan"]}


def test_tickers_are_trimmed_of_all_white_space(spark):
    frame = spark.createDataFrame([("  kqx\t\n",)], "t string")
    assert frame.select(canonical_ticker(F.col("t"))).first()[0] == "KQX"


def test_a_cut_off_answer_is_a_transport_error(monkeypatch):
    def cut_off(*_, **__):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    assert rest.http_transport("http://prices.invalid")({}) == (None, None, "IncompleteRead")
