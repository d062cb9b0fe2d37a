"""Job planning and the price-service source, offline.

Job specs, runs and service answers here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barlake.plans.ingest import ingest_run
from barlake.session import new_table_name, new_work_dir
from barlake.sources import jobs, rest
from tests.answers import good_body, record

SPEC_DDL = ("job_id bigint, name string, tickers array<string>, interval string, mode string, "
            "date_from date, date_to date, comment string, created_at timestamp")
RUN_DDL = "run_id bigint, job_id bigint, as_of date, started_at timestamp, attempt int, trigger string"
T = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
D = dt.date


def specs(spark):
    return spark.createDataFrame([
        (1, "three", ["AAPL", "TSLA", "MSFT"], "minute", "range", D(2026, 3, 20), D(2026, 3, 22), None, T),
        (2, "one day", ["AAPL"], "hour", "range", D(2022, 3, 11), D(2022, 3, 11), None, T),
        (3, "latest", ["AAPL", "", " ", None], "", "latest", D(2020, 1, 1), None, None, T),
        (4, "odd mode", ["AAPL"], "minute", "Latest", None, None, None, T),
        (5, "no list", None, "minute", "range", None, None, None, T),
        (6, "empty list", [], "minute", "range", None, None, None, T),
    ], SPEC_DDL)


def runs(spark):
    return spark.createDataFrame([
        (10, 1, D(2026, 3, 25), T, 1, "schedule"), (20, 2, D(2026, 3, 25), T, 1, "schedule"),
        (30, 3, D(2024, 3, 3), T, 1, "schedule"), (40, 4, D(2026, 3, 25), T, 1, "manual"),
        (50, 5, D(2026, 3, 25), T, 1, "schedule"), (60, 6, D(2026, 3, 25), T, 1, "schedule"),
        (70, 99, D(2026, 3, 25), T, 1, "schedule"),
    ], RUN_DDL)


def test_request_plan(spark):
    plan = sorted(tuple(r) for r in jobs.request_plan(specs(spark), runs(spark)).collect())
    assert plan == [
        (10, 0, "AAPL", "minute", "2026-03-20", "2026-03-22"),
        (10, 1, "TSLA", "minute", "2026-03-20", "2026-03-22"),
        (10, 2, "MSFT", "minute", "2026-03-20", "2026-03-22"),
        (20, 0, "AAPL", "hour", "2022-03-11", "2022-03-11"),
        (30, 0, "AAPL", None, "2024-02-28", "2024-02-28"),
        (30, 1, None, None, "2024-02-28", "2024-02-28"),
        (30, 2, " ", None, "2024-02-28", "2024-02-28"),
        (30, 3, None, None, "2024-02-28", "2024-02-28"),
    ]


def test_invalid_jobs(spark):
    bad = sorted(tuple(r) for r in jobs.invalid_jobs(specs(spark), runs(spark)).collect())
    assert bad == [(40, 4, "unknown_mode"), (50, 5, "no_tickers"), (70, 99, "missing_job")]


def test_fetch_calls_once_per_request_with_sent_parameters_only(spark):
    calls = spark.sparkContext.accumulator(0)

    def transport(params):
        calls.add(1)
        if params.get("symbols") == "TSLA":
            return None, None, "TimeoutError"
        rec = record(params["symbols"], f"{params['date_from']}T09:30:00Z", 1, 1, 1, 1, 1, False)
        return 200, good_body([rec]), None

    plan = jobs.request_plan(specs(spark), runs(spark)).where(F.col("run_id") == 10)
    answers = rest.fetch_responses(plan, transport, concurrency=2).cache()
    got = sorted((r.request_seq, r.symbols, r.http_status, r.transport_error) for r in answers.collect())
    assert got == [(0, "AAPL", 200, None), (1, "TSLA", None, "TimeoutError"), (2, "MSFT", 200, None)]
    assert calls.value == 3
    assert answers.select("response_id").distinct().count() == 3


def test_ingest_loads_nothing_when_an_answer_failed(spark):
    def transport(params):
        if params.get("symbols") == "TSLA":
            return 429, '{"error": {"code": "usage_limit_reached", "message": "limit"}}', None
        return 200, good_body([record(params["symbols"], "2026-03-20T09:30:00Z", 1, 1, 1, 1, 1, False)]), None

    run_rows = runs(spark).where(F.col("run_id") == 10)
    answers = rest.fetch_responses(jobs.request_plan(specs(spark), run_rows), transport).cache()
    answers.count()
    table = new_table_name("bars")
    from barlake.sources import bar_table

    bar_table.ensure_bar_table(spark, table, new_work_dir(spark, "bars"))
    result = ingest_run(spark, specs(spark), runs(spark), answers, table, new_work_dir(spark, "archive"), 10)
    assert (result.requests, result.report.status, result.report.inserted) == (3, "rejected", 0)
    assert spark.table(table).count() == 0
    ok = answers.where(F.col("request_seq") != 1)
    result = ingest_run(spark, specs(spark), runs(spark), ok, table, new_work_dir(spark, "archive"), 10)
    assert (result.report.status, result.report.offered, result.report.inserted) == ("loaded", 2, 2)
