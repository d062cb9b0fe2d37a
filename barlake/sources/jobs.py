"""Fetch jobs: expand each run of a job into the requests it sends.

A job spec lists tickers, an interval and a date mode: ``range`` uses the
spec's inclusive bounds, ``latest`` asks for the single day four calendar days
before the run date. Each run sends one request per list entry, in list
order. A parameter that is null or the empty string is left out of the
request; any other text, a single space included, is sent unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.select import LATEST_LAG_DAYS

#: The date modes a job may use; anything else (case matters) cannot be planned.
DATE_MODES = ("range", "latest")

_DATE_TEXT = "yyyy-MM-dd"


def sent(value: Column) -> Column:
    """The parameter as sent: NULL when it is null or empty, else unchanged."""
    return F.when(value.isNull() | (value == F.lit("")), F.lit(None)).otherwise(value)


def _runs_with_specs(specs: DataFrame, runs: DataFrame) -> DataFrame:
    spec_cols = specs.select(
        "job_id", "tickers", "interval", "mode",
        F.col("date_from").alias("spec_from"), F.col("date_to").alias("spec_to"),
        F.lit(True).alias("has_spec"),
    )
    return runs.join(spec_cols, "job_id", "left")


def request_plan(specs: DataFrame, runs: DataFrame) -> DataFrame:
    """One request per run and position in its job's ticker list.

    Runs whose job is missing, whose mode is not exactly ``range`` or
    ``latest``, or whose list is null plan nothing; empty lists plan nothing
    either. Repeated and malformed list entries keep their place. Dates are
    ``yyyy-MM-dd`` text; ``range`` bounds are used as stored, even reversed.
    """
    joined = runs.join(
        specs.select("job_id", "tickers", "interval", "mode",
                     F.col("date_from").alias("spec_from"), F.col("date_to").alias("spec_to")),
        "job_id",
    ).where(F.col("mode").isin(*DATE_MODES) & F.col("tickers").isNotNull())
    latest = F.date_format(F.date_sub(F.col("as_of"), LATEST_LAG_DAYS), _DATE_TEXT)
    is_latest = F.col("mode") == F.lit("latest")
    expanded = joined.select(
        "run_id", "interval",
        F.when(is_latest, latest).otherwise(F.date_format("spec_from", _DATE_TEXT)).alias("date_from"),
        F.when(is_latest, latest).otherwise(F.date_format("spec_to", _DATE_TEXT)).alias("date_to"),
        F.posexplode("tickers").alias("request_seq", "symbol"),
    )
    return expanded.select(
        "run_id", F.col("request_seq").cast("int").alias("request_seq"),
        sent(F.col("symbol")).alias("symbols"), sent(F.col("interval")).alias("interval"),
        sent(F.col("date_from")).alias("date_from"), sent(F.col("date_to")).alias("date_to"),
    )


def invalid_jobs(specs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that fail before any request: ``missing_job``, ``unknown_mode`` or ``no_tickers``.

    The first matching reason is reported. An empty list is not an error;
    intervals and dates are not checked.
    """
    joined = _runs_with_specs(specs, runs)
    reason = (
        F.when(F.col("has_spec").isNull(), F.lit("missing_job"))
        .when(~F.coalesce(F.col("mode").isin(*DATE_MODES), F.lit(False)), F.lit("unknown_mode"))
        .when(F.col("tickers").isNull(), F.lit("no_tickers"))
    )
    return joined.select("run_id", "job_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def unanswered_requests(plan: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Planned requests with no logged answer, as left by runs stopped partway.

    ``restarted`` tells whether another run of the same job and run date has
    a larger attempt number.
    """
    answered = responses.select("run_id", "request_seq").distinct()
    missing = plan.join(answered, ["run_id", "request_seq"], "left_anti")
    same_day = Window.partitionBy("job_id", "as_of")
    attempts = runs.select(
        "run_id", "attempt", (F.max("attempt").over(same_day) > F.col("attempt")).alias("restarted")
    )
    return missing.join(attempts, "run_id").select("run_id", "request_seq", "symbols", "attempt", "restarted")


# Reference SQL (DuckDB); tests compare the jobs with these.

#: One request per run and list position with the parameters as sent.
REQUEST_PLAN_SQL = """
WITH j AS (
  SELECT r.run_id, r.as_of, s.tickers, s.interval, s.mode, s.date_from, s.date_to
  FROM job_runs r JOIN job_specs s ON r.job_id = s.job_id
  WHERE s.mode IN ('range', 'latest') AND s.tickers IS NOT NULL),
e AS (SELECT run_id, as_of, interval, mode, date_from, date_to,
             unnest(tickers) AS symbol, generate_subscripts(tickers, 1) AS i FROM j)
SELECT run_id, CAST(i - 1 AS INTEGER) AS request_seq, nullif(symbol, '') AS symbols,
       nullif(interval, '') AS interval,
       CAST(CASE WHEN mode = 'latest' THEN as_of - 4 ELSE date_from END AS VARCHAR) AS date_from,
       CAST(CASE WHEN mode = 'latest' THEN as_of - 4 ELSE date_to END AS VARCHAR) AS date_to
FROM e
"""

#: Runs that cannot be planned, with the first reason.
INVALID_JOBS_SQL = """
SELECT run_id, job_id, reason FROM (
  SELECT r.run_id, r.job_id,
         CASE WHEN s.job_id IS NULL THEN 'missing_job'
              WHEN s.mode IS NULL OR s.mode NOT IN ('range', 'latest') THEN 'unknown_mode'
              WHEN s.tickers IS NULL THEN 'no_tickers' END AS reason
  FROM job_runs r LEFT JOIN job_specs s ON r.job_id = s.job_id) WHERE reason IS NOT NULL
"""

#: Planned requests without any logged answer.
UNANSWERED_REQUESTS_SQL = f"""
WITH plan AS ({REQUEST_PLAN_SQL})
SELECT p.run_id, p.request_seq, p.symbols, r.attempt,
       EXISTS (SELECT 1 FROM job_runs o WHERE o.job_id = r.job_id AND o.as_of = r.as_of
               AND o.attempt > r.attempt) AS restarted
FROM plan p JOIN job_runs r ON p.run_id = r.run_id
WHERE NOT EXISTS (SELECT 1 FROM api_responses a WHERE a.run_id = p.run_id AND a.request_seq = p.request_seq)
"""
