"""Physical plans: one shuffle for the daily roll-up, pushed-down filters, pruned partitions."""

from __future__ import annotations

import datetime as dt

from barlake import queries as q
from barlake.functions.calendar import near_dates
from barlake.operators import daily, keys
from barlake.session import new_table_name, new_work_dir
from barlake.sources import archive, bar_table, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_roll_up_is_one_scan_and_one_shuffle(spark, medium):
    plan = plan_text(q.daily_ohlcv(spark, medium))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan") == 1
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_parts_join_reuses_the_aggregate_partitioning(spark, medium):
    df = q.join_daily_parts(spark, medium)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 3


def test_range_filter_reaches_the_scan(spark, medium):
    plan = plan_text(q.select_range(spark, medium))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_daily_roll_up_reads_only_needed_columns(spark, medium):
    plan = plan_text(q.daily_ohlcv(spark, medium))
    assert "ReadSchema: struct<ticker:string,timestamp:timestamp_ntz,open:double" in plan
    assert "id:bigint" not in plan and "ext_hours" not in plan


def test_key_lookup_prunes_to_touched_days(spark, small):
    name = new_table_name("bars")
    bar_table.copy_into_new_table(spark, tables.stored_bars(spark, small), name, new_work_dir(spark, "bars"))
    cands = tables.stored_bars(spark, small).limit(1)
    day = cands.first().timestamp.date()
    plan = plan_text(keys.new_bars(cands, spark.table(name), [day]))
    assert "PartitionFilters: [isnotnull(day" in plan and str(day) in plan


def test_day_filter_on_stored_table_prunes_partitions(spark, small):
    name = new_table_name("bars")
    stored = bar_table.copy_into_new_table(spark, tables.stored_bars(spark, small), name,
                                           new_work_dir(spark, "bars"))
    from barlake.operators.select import select_range

    plan = plan_text(daily.daily_ohlcv(select_range(stored, None, dt.date(2025, 3, 3), dt.date(2025, 3, 14))))
    assert "PartitionFilters: [isnotnull(day" in plan


def test_key_lookup_cuts_stored_rows_to_batch_days_before_any_shuffle(spark, medium):
    cands = tables.stored_bars(spark, medium).limit(3)
    plan = plan_text(keys.new_bars(cands, tables.stored_bars(spark, medium)))
    assert "BroadcastHashJoin [_day" in plan and "LeftSemi" in plan


def parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("posexplode")


def test_bodies_are_parsed_once(spark, small):
    for job in (q.new_bars, q.replay_all_runs, q.run_audits, q.conflicting_revisions, q.affected_ticker_days):
        assert parses(job(spark, small)) == 0, job.__name__  # reads rows parsed and stored before
    assert plan_text(q.reject_summary(spark, small)).count("FileScan") <= 2


def test_numbering_does_not_grow_with_partitions(spark, small):
    bars = tables.stored_bars(spark, small).drop("id")
    few = plan_text(keys.number_consecutively(bars, 1))
    assert "map(" not in few and "BroadcastHashJoin" in few


def test_no_query_runs_python_on_executors(spark, small):
    jobs = [q.daily_ohlcv, q.join_daily_parts, q.bars_at_interval, q.session_ohlcv, q.daily_vwap,
            q.top_volume_tickers, q.daily_returns, q.bar_day_gaps, q.approx_volume_quantiles,
            q.ext_hours_imputation, q.implausible_bars, q.ticker_case_variants, q.response_errors,
            q.flatten_bars, q.invalid_bars, q.conform_bars, q.dedupe_bars, q.new_bars, q.batch_key_conflicts,
            q.conflicting_revisions, q.off_request_bars, q.combine_batches, q.duplicate_responses,
            q.archive_name_collisions, q.reject_summary, q.failed_runs, q.fetch_lag, q.request_plan,
            q.replay_all_runs, q.replay_archive]
    for job in jobs:
        plan = plan_text(job(spark, small))
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow"):
            assert node not in plan, (job.__name__, node)


def test_the_rest_source_is_the_python_step(spark):
    from barlake.sources import rest

    plan_df = spark.createDataFrame([(1, 0, "AAA", "minute", "2026-03-20", "2026-03-20")],
                                    "run_id long, request_seq int, symbols string, interval string, "
                                    "date_from string, date_to string")
    plan = plan_text(rest.fetch_responses(plan_df, lambda params: (200, "{}", None)))
    assert "MapInPandas" in plan


def test_loads_read_only_row_groups_near_their_days(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(bar_table, "append_rows", lambda rows, name: seen.append(plan_text(rows)))
    q.load_bars(spark, small)
    scans = [line for line in seen[0].splitlines() if "FileScan parquet" in line and "intraday_prices" in line]
    assert scans and all("GreaterThanOrEqual(timestamp" in line and "LessThan(timestamp" in line for line in scans)
    assert all("ReadSchema: struct<ticker:string,timestamp:timestamp_ntz>" in line for line in scans)  # keys alone, no id
    for job in (q.new_bars, q.conflicting_revisions, q.affected_ticker_days, q.assign_ids, q.replay_all_runs):
        assert "GreaterThanOrEqual(timestamp" in plan_text(job(spark, small)), job.__name__


def test_date_bounds_cover_all_days_in_few_ranges(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=7 * k + k % 5) for k in range(200)]
    times = spark.sql("SELECT explode(sequence(DATE'2019-12-30', DATE'2024-01-01')) AS day").selectExpr("day", "cast(day AS timestamp_ntz) AS t")
    for listed, most in ((days, 64), (days[:3], 64), (days, 1), ([], 64)):
        let_in = {r.day for r in times.where(near_dates(times["t"], listed, most)).collect()}
        assert set(listed) <= let_in
        assert len(let_in) == len(listed) or len(listed) > most
    assert not times.where(near_dates(times["t"], days[:1])).where("day <> DATE'2020-01-01'").count()


def test_words_meet_without_a_broadcast(spark):
    from barlake.llm.spelling import _lookups

    words = spark.createDataFrame([("harbour", 9, 7), ("harbor", 90, 6)], "word string, n long, size int")
    plan = plan_text(_lookups(words))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_corrections_meet_stored_bars_without_a_broadcast(spark, small):
    from barlake.operators import history, responses

    received = responses.candidate_bars(tables.api_responses(spark, small), ["interval"])
    plan = plan_text(history.revisions(tables.stored_bars(spark, small), received))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_generated_code_for_records_is_short_enough_to_be_compiled(spark, small):
    from barlake.operators import responses

    plan = responses.candidate_bars(tables.api_responses(spark, small))._jdf.queryExecution()
    stages = plan.debug().codegenToSeq()
    longest = max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
    assert 0 < longest < 8000  # the JVM only interprets longer methods


def test_archived_bodies_are_shuffled_once(spark, small):
    plan = plan_text(archive.distinct_answers(tables.api_responses(spark, small)))
    assert plan.count("Exchange rangepartitioning(response_id") == 1 and plan.count("Exchange ") == 1
