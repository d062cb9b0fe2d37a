"""Whole-job properties checked against brute-force or batch versions at small scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlake import queries as q
from barlake.operators import keys, responses
from barlake.plans import load, replay
from barlake.session import new_work_dir
from barlake.sources import bar_table, tables
from barlake.streaming import incremental
from tests.frames import assert_same_rows, rows_of

BAR = ["ticker", "timestamp", "open", "high", "low", "close", "volume", "ext_hours"]


def test_ordered_replay_equals_loading_run_by_run(spark, small):
    """The set-based replay equals a loop of all-or-nothing loads in start order."""
    runs = tables.job_runs(spark, small)
    log = tables.api_responses(spark, small)
    name, _ = q.working_table(spark, small)
    order = [r.run_id for r in runs.orderBy("started_at", "run_id").collect()]
    expected_rows, expected_audits = [], []
    for run_id in order:
        report = load.load_bars(spark, log.where(F.col("run_id") == run_id), name, all_or_nothing=True)
        added = load.appended_since(spark, name, report.max_id_before)
        expected_rows += [(run_id, *r) for r in rows_of(added.select(*BAR))] if report.inserted else []
        offered = report.offered if report.status == "loaded" else 0
        expected_audits.append((run_id, report.status, report.rows_before, offered, report.inserted,
                                report.rows_after))
    stored = tables.stored_bars(spark, small)
    assert_same_rows(rows_of(replay.replay_all_runs(runs, log, stored)), expected_rows)
    assert_same_rows(rows_of(replay.run_audits(runs, log, stored, stored.count())), expected_audits)


def test_streaming_load_equals_batch_load(spark, small):
    batch = rows_of(q.load_bars(spark, small).select(*BAR))
    streamed = rows_of(q.incremental_load(spark, small).select(*BAR))
    assert_same_rows(streamed, batch)


def test_stream_rejects_equal_batch_rejects(spark, medium):
    log = tables.api_responses(spark, medium)
    assert_same_rows(rows_of(q.stream_quarantine(spark, medium)), rows_of(load.reject_rows(log)))


def test_load_appends_exactly_new_bars(spark, medium):
    appended = rows_of(q.load_bars(spark, medium).select(*BAR))
    fresh = rows_of(q.new_bars(spark, medium).select(*BAR))
    assert_same_rows(appended, fresh)


def test_dedupe_keeps_earliest_arrival_by_brute_force(spark, medium):
    cands = responses.candidate_bars(tables.api_responses(spark, medium)).toPandas()
    cands = cands.sort_values(["fetched_at", "response_id", "pos"]).drop_duplicates(["ticker", "timestamp"])
    expected = [tuple(None if v != v else v for v in r) for r in cands[[*BAR]].itertuples(index=False)]
    got = rows_of(keys.dedupe_bars(responses.candidate_bars(tables.api_responses(spark, medium))).select(*BAR))
    assert_same_rows(got, [tuple(r) for r in expected])


def test_refreshed_daily_table_equals_full_recompute(spark, medium):
    refreshed = rows_of(q.refresh_daily_ohlcv(spark, medium))
    name, _ = q.working_table(spark, medium)
    load.load_bars(spark, tables.api_responses(spark, medium), name)
    from barlake.operators.daily import daily_ohlcv

    assert_same_rows(refreshed, rows_of(daily_ohlcv(spark.table(name).drop("day"))))


def test_streaming_daily_equals_daily_of_loaded_table(spark, small):
    streamed = rows_of(q.streaming_daily_ohlcv(spark, small))
    name, _ = q.working_table(spark, small)
    load.load_bars(spark, tables.api_responses(spark, small), name)
    from barlake.operators.daily import daily_ohlcv

    assert_same_rows(streamed, rows_of(daily_ohlcv(spark.table(name))))


def test_repartitioned_input_changes_nothing(spark, medium):
    log = tables.api_responses(spark, medium)
    one = rows_of(keys.dedupe_bars(responses.candidate_bars(log)))
    many = rows_of(keys.dedupe_bars(responses.candidate_bars(log.repartition(13))))
    assert_same_rows(many, one)


def test_archive_round_trip_keeps_bodies(spark, medium):
    log = tables.api_responses(spark, medium).dropDuplicates(["response_id"])
    back = q.archive_responses(spark, medium)
    original = {r.response_id: (r.run_id, r.fetched_at, r.body, r.transport_error) for r in log.collect()}
    archived = {r.response_id: (r.run_id, r.fetched_at, r.body, r.transport_error) for r in back.collect()}
    assert archived == original
    failing = {r.response_id for r in q.response_errors(spark, medium).collect()}
    assert {r.response_id for r in back.where(F.col("status") == "error").collect()} == failing


def test_document_folder_reads_whole_files(spark, tmp_path):
    from barlake.sources import archive

    # Made-up archive documents for the test: one indented, one cut off.
    (tmp_path / "data_2020-01-01_00-00-00.json").write_text('{\n  "meta": {},\n  "data": []\n}\n')
    (tmp_path / "data_2020-01-01_00-00-01.json").write_text('{\n  "meta": {},\n  "data": [\n')
    files = archive.read_document_folder(spark, str(tmp_path))
    statuses = sorted((r.path.rsplit("/", 1)[1], r.status) for r in archive.replay_archive(files).collect())
    assert statuses == [("data_2020-01-01_00-00-00.json", "ok"), ("data_2020-01-01_00-00-01.json", "error")]


def test_archive_load_appends_unseen_bars(spark, small):
    appended = q.replay_archive_load(spark, small)
    stored = tables.stored_bars(spark, small)
    assert appended.join(stored, ["ticker", "timestamp"], "left_semi").count() == 0
    assert appended.select("ticker", "timestamp").distinct().count() == appended.count()
    assert appended.agg(F.min("id")).first()[0] > stored.agg(F.max("id")).first()[0]


def test_incremental_rejects_are_not_written_twice(spark, small):
    name, _ = q.working_table(spark, small)
    progress, rejects = new_work_dir(spark, "progress"), new_work_dir(spark, "rejects")
    source = tables.table_path(small, tables.API_RESPONSES)
    for _ in range(2):
        incremental.start_incremental_load(spark, source, name, progress, rejects).awaitTermination()
    got = incremental.read_rejects(spark, rejects)
    assert got.count() == got.dropDuplicates(["response_id", "pos"]).count()
    assert bar_table.table_stats(spark, name)[0] == tables.stored_bars(spark, small).count() + \
        q.new_bars(spark, small).count()


def test_daily_bars_of_answers_equal_daily_bars_after_loading_into_empty_table(spark, medium):
    from barlake.operators.daily import daily_ohlcv
    from barlake.session import new_table_name

    name = new_table_name("bars")
    bar_table.ensure_bar_table(spark, name, new_work_dir(spark, "bars"))
    load.load_bars(spark, tables.api_responses(spark, medium), name)
    assert_same_rows(rows_of(q.ohlcv_from_responses(spark, medium)), rows_of(daily_ohlcv(spark.table(name))))
