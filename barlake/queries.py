"""Ready-to-run jobs over a bar store folder.

Each function takes a session and the folder holding the tables
(``intraday_prices``, ``api_responses``, ``job_specs``, ``job_runs``,
``archive_files``; see :mod:`barlake.sources.tables`) and returns a
DataFrame. Jobs that write (loads, archives, streams) read the stored bars
where they lie and write under the session's shared folder
(``spark.checkpoint.dir``), never to the input folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import (
    analytics, backfill, daily, history, imputation, intervals, keys, quality, response_fields as fields, response_log, responses,
    select, trading)
from barlake.operators import job_status as status
from barlake.plans import cleaning, corrections, load, refresh, replay, store, views
from barlake.plans.ingest import ingest_run as run_ingest
from barlake.schema import BAR_COLUMNS
from barlake.session import new_table_name, new_work_dir, shared_dir
from barlake.sources import archive, bar_table, jobs, tables
from barlake.sources.files import exists, kept
from barlake.streaming import daily as daily_stream
from barlake.streaming import incremental, usage

#: Default report window of the range queries.
RANGE_FROM = dt.date(2025, 3, 3)
RANGE_TO = dt.date(2025, 3, 14)
#: Default run date of the ``latest`` queries.
LATEST_AS_OF = dt.date(2025, 6, 13)


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.stored_bars(spark, base_dir)


def _stored_at(base_dir: str) -> str:
    """Where the stored bars lie, for jobs that leave them there."""
    return tables.table_path(base_dir, tables.INTRADAY_PRICES)


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.api_responses(spark, base_dir)


def _candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid logged records, parsed once and kept for jobs that read them several times."""
    return load.candidates_from(load.parsed_once(_log(spark, base_dir)))


# Daily roll-ups of the stored table -------------------------------------------------


def daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, close, highest high, lowest low and volume per ticker and day."""
    return daily.daily_ohlcv(_bars(spark, base_dir))


def daily_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open of each ticker's first bar of each day."""
    return daily.daily_open(_bars(spark, base_dir))


def daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close of each ticker's last bar of each day."""
    return daily.daily_close(_bars(spark, base_dir))


def daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest high, lowest low and total volume per ticker and day."""
    return daily.daily_extremes(_bars(spark, base_dir))


def join_daily_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars assembled from their open, close and extremes parts."""
    bars = _bars(spark, base_dir)
    return daily.join_daily_parts(daily.daily_open(bars), daily.daily_close(bars), daily.daily_extremes(bars))


def sort_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars ordered by ticker, then day."""
    return daily.sort_daily(daily.daily_ohlcv(_bars(spark, base_dir)))


def bars_at_interval(spark: SparkSession, base_dir: str, interval: str = "hour") -> DataFrame:
    """Stored bars rolled up to hour (or minute) bars per ticker."""
    return daily.bars_at_interval(_bars(spark, base_dir), interval)


def hourly_daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars computed from the hour roll-up (equal to the daily bars of the raw bars)."""
    return daily.daily_ohlcv(daily.bars_at_interval(_bars(spark, base_dir), "hour"))


def daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted average price per ticker and day."""
    return daily.daily_vwap(_bars(spark, base_dir))


def session_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars split into regular, extended and unflagged sessions."""
    return daily.session_ohlcv(_bars(spark, base_dir))


def daily_bar_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of each ticker-day by session flag, with first and last bar times."""
    return daily.daily_bar_counts(_bars(spark, base_dir))


def ticker_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker: bars, days, first and last bar time."""
    return daily.ticker_coverage(_bars(spark, base_dir))


# Filters ---------------------------------------------------------------------------


def select_range(spark: SparkSession, base_dir: str, tickers=None, date_from=RANGE_FROM,
                 date_to=RANGE_TO) -> DataFrame:
    """Stored bars of the listed tickers between two inclusive dates."""
    return select.select_range(_bars(spark, base_dir), tickers, date_from, date_to)


def select_latest(spark: SparkSession, base_dir: str, tickers=None, as_of=LATEST_AS_OF) -> DataFrame:
    """Stored bars of the day four calendar days before the run date."""
    return select.select_latest(_bars(spark, base_dir), tickers, as_of)


def range_daily_ohlcv(spark: SparkSession, base_dir: str, tickers=None, date_from=RANGE_FROM,
                      date_to=RANGE_TO) -> DataFrame:
    """Daily bars of the listed tickers over an inclusive range, in ticker and day order."""
    picked = select.select_range(_bars(spark, base_dir), tickers, date_from, date_to)
    return daily.sort_daily(daily.daily_ohlcv(picked))


def latest_daily_ohlcv(spark: SparkSession, base_dir: str, tickers=None, as_of=LATEST_AS_OF) -> DataFrame:
    """Daily bars of the day four calendar days before the run date."""
    return daily.daily_ohlcv(select.select_latest(_bars(spark, base_dir), tickers, as_of))


# Reports ---------------------------------------------------------------------------


def top_volume_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day, the five tickers with the largest daily volume."""
    return analytics.top_volume_tickers(daily.daily_ohlcv(_bars(spark, base_dir)))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close return of each ticker from its previous bar day."""
    return analytics.daily_returns(daily.daily_ohlcv(_bars(spark, base_dir)))


def bar_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing weekdays between consecutive bar days of each ticker."""
    return analytics.bar_day_gaps(_bars(spark, base_dir))


def stale_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers whose newest bar lags the stored table's newest bar day, in weekdays."""
    bars = _bars(spark, base_dir)
    newest = bars.agg(F.max(F.col("timestamp").cast("date"))).first()[0]
    return analytics.stale_tickers(bars, newest)


def approx_distinct_tickers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct tickers with bars on each day."""
    return analytics.approx_distinct_tickers_daily(_bars(spark, base_dir))


def approx_volume_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of bar volume per ticker."""
    return analytics.approx_volume_quantiles(_bars(spark, base_dir))


def ticker_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tickers that differ only by case or surrounding white space."""
    return quality.ticker_case_variants(_bars(spark, base_dir))


def implausible_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars whose values cannot describe a real bar."""
    return quality.implausible_bars(_bars(spark, base_dir))


# Answers of the price service ---------------------------------------------------------


def response_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed answers with their reason, error code and detail."""
    return responses.response_errors(_log(spark, base_dir))


def flatten_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of ``data`` of every well-formed answer."""
    return responses.flatten_bars(_log(spark, base_dir))


def invalid_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with a missing key, a null required value or a value of the wrong type."""
    return responses.invalid_bars(_log(spark, base_dir))


def conform_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records cast to the stored types, bar time read as wall clock."""
    return responses.conform_bars(_log(spark, base_dir))


def dedupe_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of each (ticker, timestamp) among all valid logged records."""
    return keys.dedupe_bars(responses.candidate_bars(_log(spark, base_dir)))


def ohlcv_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars of all logged answers as if loaded into an empty table."""
    return daily.daily_ohlcv(keys.dedupe_bars(responses.candidate_bars(_log(spark, base_dir))))


def new_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated candidates whose key is not stored yet."""
    candidates = _candidates(spark, base_dir)
    return keys.new_bars(keys.dedupe_bars(candidates), _bars(spark, base_dir), keys.day_list(candidates))


def affected_ticker_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker-days a load of all logged answers would change."""
    stored, candidates = _bars(spark, base_dir), _candidates(spark, base_dir)
    days = keys.day_list(candidates)
    return keys.affected_ticker_days(keys.new_bars(keys.dedupe_bars(candidates), stored, days), stored, days)


def batch_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys shared by several valid records: versions and the winning record."""
    return keys.batch_key_conflicts(responses.candidate_bars(_log(spark, base_dir)))


def interval_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys receiving both minute and hour bars."""
    return keys.interval_collisions(responses.candidate_bars(_log(spark, base_dir), ["interval"]))


def conflicting_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming valid records that disagree with the stored bar of their key."""
    candidates = _candidates(spark, base_dir)
    return keys.conflicting_revisions(candidates, _bars(spark, base_dir), keys.day_list(candidates))


def off_request_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records for another ticker or outside the requested window."""
    cands = responses.candidate_bars(_log(spark, base_dir), ["symbols", "date_from", "date_to"])
    return keys.off_request_bars(cands)


def ext_hours_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted session flag for stored bars whose flag is null, learned from the others."""
    return imputation.ext_hours_imputation(_bars(spark, base_dir))


# Log reports -------------------------------------------------------------------------


def combine_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's answers as one ordered batch, repeated requests kept."""
    return response_log.combine_batches(_log(spark, base_dir))


def empty_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed answers that carry no bars."""
    return response_log.empty_responses(_log(spark, base_dir))


def duplicate_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests answered more than once and how they ended."""
    return response_log.duplicate_responses(_log(spark, base_dir))


def archive_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers that a per-second archive file name would overwrite."""
    return response_log.archive_name_collisions(_log(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected answers and records per run and reason."""
    return response_log.reject_summary(_log(spark, base_dir))


def fetch_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per answer: days between the fetch and the newest bar it carried."""
    return response_log.fetch_lag(responses.candidate_bars(_log(spark, base_dir), ["run_id"]))


def failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose all-or-nothing load fails because something is rejected."""
    return response_log.failed_runs(_log(spark, base_dir))


# Job plans -----------------------------------------------------------------------------


def request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One request per run and ticker-list entry, with resolved dates and sent parameters."""
    return jobs.request_plan(tables.job_specs(spark, base_dir), tables.job_runs(spark, base_dir))


def invalid_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that fail before sending any request."""
    return jobs.invalid_jobs(tables.job_specs(spark, base_dir), tables.job_runs(spark, base_dir))


def unanswered_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned requests without a logged answer."""
    runs = tables.job_runs(spark, base_dir)
    plan = jobs.request_plan(tables.job_specs(spark, base_dir), runs)
    return jobs.unanswered_requests(plan, _log(spark, base_dir), runs)


# Loads into a working copy of the stored table ------------------------------------------


def working_table(spark: SparkSession, base_dir: str, label: str = "bars") -> tuple[str, str]:
    """A new catalog bar table under the shared folder holding a copy of the stored bars.

    Returns ``(table name, location)``.
    """
    name, location = new_table_name(label), new_work_dir(spark, label)
    bar_table.copy_into_new_table(spark, _bars(spark, base_dir), name, location)
    return name, location


def new_part(spark: SparkSession) -> str:
    """Name of an empty bar table that receives new rows; older bars stay in the folder."""
    name = new_table_name("bars")
    bar_table.ensure_bar_table(spark, name, new_work_dir(spark, "bars"))
    return name


def bar_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the part for new bars if absent (twice: the second time changes nothing); scan all stored bars."""
    name = new_part(spark)
    bar_table.ensure_bar_table(spark, name)
    return bar_table.to_table_rows(_bars(spark, base_dir)).unionByName(bar_table.scan_bar_table(spark, name))


def load_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append all logged answers to the stored bars; the rows appended."""
    name = new_part(spark)
    report = load.load_bars(spark, _log(spark, base_dir), name, reject_path=new_work_dir(spark, "rejects"),
                            base=_stored_at(base_dir))
    return load.appended_since(spark, name, report.max_id_before)


def load_into(spark: SparkSession, base_dir: str, location: str) -> DataFrame:
    """Load all logged answers into the lasting bar table at ``location``, made if absent; the load's report.

    The catalog name ``bars`` refers to the table, and the stored view
    ``ohlcv`` holds its daily bars. Rows already there stay as they are. What
    a load rejects is kept beside the table, in ``<location>-rejects``; the
    column ``load`` there tells loads apart.
    """
    bar_table.ensure_bar_table(spark, "bars", location)
    found = bar_table.table_location(spark, "bars")
    if not found.rstrip("/").endswith(location.split("://")[-1].rstrip("/")):
        raise ValueError(f"the catalog already has a table bars at {found}")
    if exists(spark, location):
        spark.catalog.recoverPartitions("bars")
    rejects = f"{location.rstrip('/')}-rejects/load={uuid.uuid4().hex[:12]}"
    report = load.load_bars(spark, _log(spark, base_dir), "bars", reject_path=rejects)
    views.publish_ohlcv_view(spark, "bars", lasting=True)
    return load.audit_frame(spark, [report])


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of a load of all logged answers: rows before and after, offered, inserted, rejected."""
    report = load.load_bars(spark, _log(spark, base_dir), new_part(spark), reject_path=new_work_dir(spark, "rejects"),
                            base=_stored_at(base_dir))
    return load.audit_frame(spark, [report], extra=[]).withColumn("rejected", F.lit(report.rejected).cast("long"))


def reload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same batch loaded twice; the second load inserts nothing."""
    name, log, stored = new_part(spark), _log(spark, base_dir), _stored_at(base_dir)
    first = load.load_bars(spark, log, name, base=stored)
    second = load.load_bars(spark, log, name, base=stored)
    return _numbered(spark, [first, second])


def _numbered(spark: SparkSession, reports: list) -> DataFrame:
    """Load reports numbered 1, 2, ... in the order the loads ran."""
    rows = [(i + 1, r.rows_before, r.offered, r.inserted, r.rows_after) for i, r in enumerate(reports)]
    schema = "load int, rows_before bigint, offered bigint, inserted bigint, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def assign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """New bars with distinct ids above every stored id."""
    max_id = bar_table.footer_stats(spark, _stored_at(base_dir))[1]
    return keys.assign_ids(new_bars(spark, base_dir), max_id).select("id", "ticker", "timestamp")


def ohlcv_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the published ``ohlcv`` view over the stored table."""
    name = new_table_name("stored")
    bar_table_scan(spark, base_dir).createOrReplaceTempView(name)
    return views.publish_ohlcv_view(spark, name)


def ingest_run(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """The whole batch run of one run (default: the first run with logged answers); its audit row."""
    log = _log(spark, base_dir)
    if run_id is None:
        run_id = int(log.agg(F.min("run_id")).first()[0])
    result = run_ingest(spark, tables.job_specs(spark, base_dir), tables.job_runs(spark, base_dir), log,
                        new_part(spark), new_work_dir(spark, "archive"), run_id, base=_stored_at(base_dir))
    r = result.report
    return spark.createDataFrame(
        [(run_id, r.status, r.rows_before, r.offered, r.inserted, r.rows_after)],
        "run_id bigint, status string, rows_before bigint, offered bigint, inserted bigint, rows_after bigint",
    )


def replay_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars each recorded run inserts when all runs are replayed in start order."""
    return replay.replay_all_runs(tables.job_runs(spark, base_dir), _log(spark, base_dir), _bars(spark, base_dir))


def run_audits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load report of every run during the ordered replay."""
    stored = _bars(spark, base_dir)
    return replay.run_audits(tables.job_runs(spark, base_dir), _log(spark, base_dir), stored, stored.count())


def refresh_daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily table after a load, refreshed on the touched ticker-days only."""
    name, daily_name, stored = new_part(spark), new_table_name("daily"), _stored_at(base_dir)
    refresh.create_daily_table(spark, daily_name, new_work_dir(spark, "daily"), _bars(spark, base_dir))
    report = load.load_bars(spark, _log(spark, base_dir), name, base=stored)
    appended = load.appended_since(spark, name, report.max_id_before).select(
        "ticker", F.col("timestamp").cast("date").alias("day"))
    refresh.refresh_daily(spark, name, daily_name, appended, stored)
    return refresh.read_daily_table(spark, daily_name)


# Archives -------------------------------------------------------------------------------


def archive_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged answer written to an archive folder by outcome and run, read back."""
    path = new_work_dir(spark, "archive")
    archive.archive_responses(_log(spark, base_dir), path)
    return archive.read_archive(spark, path).select(
        "response_id", "run_id", "status", "fetched_at", "body", "transport_error")


def replay_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved archive documents read back as answers."""
    return archive.replay_archive(tables.archive_files(spark, base_dir))


def replay_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of every archive file appended to the stored table; the rows appended."""
    name = new_part(spark)
    report = load.load_archive_documents(spark, tables.archive_files(spark, base_dir), name,
                                         reject_path=new_work_dir(spark, "archive-rejects"), base=_stored_at(base_dir))
    return load.appended_since(spark, name, report.max_id_before)


# Streaming --------------------------------------------------------------------------------


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def incremental_stream(spark: SparkSession, base_dir: str) -> dict:
    """Stream all logged answers into a table of new bars; returns its name, rejects and start id."""
    name, stored = new_part(spark), _stored_at(base_dir)
    max_id = load.stored_stats(spark, name, stored)[1]
    rejects = new_work_dir(spark, "stream-rejects")
    _drain(incremental.start_incremental_load(
        spark, tables.table_path(base_dir, tables.API_RESPONSES), name, new_work_dir(spark, "stream-progress"),
        rejects, base=stored))
    return {"table": name, "rejects": rejects, "max_id": max_id}


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the streaming load appends once the log is drained."""
    state = incremental_stream(spark, base_dir)
    return load.appended_since(spark, state["table"], state["max_id"])


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects the streaming load set aside."""
    state = incremental_stream(spark, base_dir)
    return incremental.read_rejects(spark, state["rejects"])


def streaming_daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars kept current by a stream over the bar table while the streaming load runs."""
    shared_dir(spark)
    daily_name = new_table_name("daily")
    refresh.create_daily_table(spark, daily_name, new_work_dir(spark, "daily"), _bars(spark, base_dir))
    loaded = incremental_stream(spark, base_dir)["table"]
    _drain(daily_stream.start_daily_refresh(spark, loaded, bar_table.table_location(spark, loaded), daily_name,
                                            new_work_dir(spark, "daily-progress"), base=_stored_at(base_dir)))
    return refresh.read_daily_table(spark, daily_name)


def stream_api_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of service calls and how they ended, kept while the log streams in."""
    counts = new_work_dir(spark, "usage")
    _drain(usage.start_usage_counts(spark, tables.table_path(base_dir, tables.API_RESPONSES), counts, new_work_dir(spark, "usage-progress")))
    return usage.read_usage(spark, counts)


# What the service said, what is stored, and what is missing --------------------------------


def bar_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every bar the service sent, with the time span in which it was the latest known."""
    return history.bar_history(responses.candidate_bars(_log(spark, base_dir), ["interval"]))


def rebuild_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the stored table differs, per ticker-day, from a rebuild out of the archive and the answer log."""
    archived = load.archived_records(tables.archive_files(spark, base_dir))
    received = history.first_received(archived, responses.candidate_bars(_log(spark, base_dir)))
    return history.compare_with_stored(received, _bars(spark, base_dir))


def response_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field path and value type that answers held, how often, and when."""
    return fields.response_fields(_log(spark, base_dir))


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest date ranges that cover every ticker-day asked for and not stored."""
    return backfill.backfill_plan(request_plan(spark, base_dir), _bars(spark, base_dir))


def job_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each job's latest run failed, why, and since when."""
    results = status.run_results(tables.job_runs(spark, base_dir), invalid_jobs(spark, base_dir), failed_runs(spark, base_dir),
                                 unanswered_requests(spark, base_dir))
    return status.job_status(kept(spark, results, "run-results"))


def ticker_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total return, volatility and deepest fall of every ticker's stored history."""
    return analytics.ticker_risk(daily_ohlcv(spark, base_dir))


def daily_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving averages, MACD and RSI of every ticker and day."""
    return trading.daily_indicators(daily_ohlcv(spark, base_dir))


def breakout_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trades that a breakout rule with a trailing stop would have made."""
    return trading.breakout_trades(daily_ohlcv(spark, base_dir))


def apply_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A copy of the stored table with the service's later corrections; ``revised_by`` names the answer that made one."""
    name, replaced = new_part(spark), new_work_dir(spark, "replaced-values")
    received = responses.candidate_bars(_log(spark, base_dir), ["interval"])
    corrections.write_revised_bars(spark, _bars(spark, base_dir), received, name, replaced)
    revised_by = spark.read.parquet(replaced).select("id", "revised_by")
    return bar_table.scan_bar_table(spark, name).drop("day").join(revised_by, "id", "left")


def split_by_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bars written as a table of minute bars and one of hour bars; both read back with their interval."""
    parts = {interval: new_part(spark) for interval in ("minute", "hour")}
    received = responses.candidate_bars(_log(spark, base_dir), ["interval"])
    corrections.write_split_bars(spark, _bars(spark, base_dir), received, parts["minute"], parts["hour"])
    minute, hour = (spark.table(name).select("id", F.lit(interval).alias("interval"), *BAR_COLUMNS[1:]) for interval, name in parts.items())
    return minute.unionByName(hour)


def minute_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's minute bars as an evenly spaced series without gaps within a date."""
    received = responses.candidate_bars(_log(spark, base_dir), ["interval"])
    return intervals.minute_grid(intervals.with_interval(_bars(spark, base_dir), received).where("interval = 'minute'"))


def clean_bar_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bars written as an analysis-ready table; bars that don't fit are set aside with a reason."""
    name = new_part(spark)
    cleaning.write_clean_bars(spark, _bars(spark, base_dir), name, new_work_dir(spark, "set-aside"))
    return bar_table.scan_bar_table(spark, name).drop("day")


def lasting_bar_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the archive and the log in separate sessions into one store; its view as a third session reads it."""
    name, location = new_table_name("store"), new_work_dir(spark, "store")
    first = spark.newSession()
    store.open_store(first, name, location, tables.stored_bars(first, base_dir))
    store.load_archive(first, name, tables.archive_files(first, base_dir), new_work_dir(spark, "archive-rejects"))
    second = spark.newSession()
    store.open_store(second, name, location)
    store.load_log(second, name, _log(second, base_dir), new_work_dir(spark, "rejects"))
    return store.read_daily(spark.newSession(), name)
