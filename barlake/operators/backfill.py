"""The fewest requests that fetch every ticker-day that jobs asked for and the stored table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import bar_day, weekdays_before
from barlake.functions.text import canonical_ticker

_SERIES = ["ticker", "interval"]


def wanted_ranges(plan: DataFrame) -> DataFrame:
    """Date ranges of the planned requests per ticker and interval, overlapping and touching ones merged.

    ``plan`` has one row per request (see :func:`barlake.sources.jobs.request_plan`).
    Requests without a ticker, a date or an interval of minute or hour are left out, as are reversed ranges.
    """
    asked = plan.select(
        canonical_ticker(F.col("symbols")).alias("ticker"), "interval",
        F.col("date_from").try_cast("date").alias("first"), F.col("date_to").try_cast("date").alias("last"))
    asked = asked.where((F.col("ticker") != "") & F.col("interval").isin("minute", "hour") & (F.col("first") <= F.col("last")))
    by_start = Window.partitionBy(*_SERIES).orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= F.date_add(reached, 1), 0).otherwise(1)
    numbered = asked.distinct().withColumn("starts", starts).withColumn("block", F.sum("starts").over(by_start))
    return numbered.groupBy(*_SERIES, "block").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("block")


def backfill_plan(plan: DataFrame, bars: DataFrame) -> DataFrame:
    """Missing weekdays of the wanted ranges, joined into runs: ``date_from``, ``date_to``, ``weekdays``.

    Tickers are trimmed and upper-cased on both sides; a day with any bar is
    present. Runs go on over weekends. Holidays are unknown and stay missing.
    """
    day = F.explode(F.sequence("first", "last")).alias("day")
    wanted = wanted_ranges(plan).select(*_SERIES, day).where(F.weekday("day") < 5)
    present = bars.select("ticker", bar_day(F.col("timestamp")).alias("day")).distinct()
    present = present.select(canonical_ticker(F.col("ticker")).alias("ticker"), "day").distinct()
    missing = wanted.join(present, ["ticker", "day"], "left_anti")
    by_day = Window.partitionBy(*_SERIES).orderBy("day")
    runs = missing.withColumn("run", weekdays_before(F.col("day")) - F.row_number().over(by_day))
    return runs.groupBy(*_SERIES, "run").agg(
        F.min("day").alias("date_from"), F.max("day").alias("date_to"), F.count(F.lit(1)).cast("int").alias("weekdays")).drop("run")


# Reference SQL (DuckDB); tests compare the job with it.

#: Missing weekdays joined into runs, every planned request spelled out day by day.
BACKFILL_PLAN_SQL = r"""
WITH plan AS (
  SELECT unnest(s.tickers) AS symbol, s.interval, CASE WHEN s.mode = 'latest' THEN r.as_of - 4 ELSE s.date_from END AS f,
         CASE WHEN s.mode = 'latest' THEN r.as_of - 4 ELSE s.date_to END AS t
  FROM job_runs r JOIN job_specs s ON r.job_id = s.job_id WHERE s.mode IN ('range', 'latest')),
w AS (SELECT DISTINCT upper(regexp_replace(symbol, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ticker, interval,
             CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(t AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM plan WHERE interval IN ('minute', 'hour') AND f IS NOT NULL AND t IS NOT NULL),
m AS (SELECT * FROM w WHERE ticker <> '' AND isodow(day) <= 5 AND (ticker, day) NOT IN (
        SELECT (upper(regexp_replace(ticker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), CAST("timestamp" AS DATE)) FROM intraday_prices)),
g AS (SELECT *, sum(CASE WHEN day - before <= CASE WHEN isodow(day) = 1 THEN 3 ELSE 1 END THEN 0 ELSE 1 END)
                  OVER (PARTITION BY ticker, interval ORDER BY day) AS run
      FROM (SELECT *, lag(day) OVER (PARTITION BY ticker, interval ORDER BY day) AS before FROM m))
SELECT ticker, interval, min(day) AS date_from, max(day) AS date_to, CAST(count(*) AS INTEGER) AS weekdays
FROM g GROUP BY ticker, interval, run
"""
