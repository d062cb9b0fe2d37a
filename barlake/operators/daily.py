"""Daily and intraday roll-ups of stored bars.

The daily bar of a ticker is the open of its first bar of the calendar day,
the close of its last, the highest high, the lowest low and the summed volume.
Every bar counts (extended hours, unflagged, minute and hour bars alike); a
day without bars has no row. ``(ticker, timestamp)`` is unique, so first and
last bars never tie. NaN orders above every number and a sum holding NaN is
NaN, which is Spark's own ordering and arithmetic.

All roll-ups are one ``groupBy`` with map-side partial aggregation
(``min_by``/``max_by`` merge partially too), so each is one scan and one
shuffle of at most one row per group and map task. A ticker-day holds at most
one bar per minute, so no group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import bar_day, bucket_start
from barlake.schema import DAILY_COLUMNS


def with_day(bars: DataFrame) -> DataFrame:
    """``bars`` with ``day``, the calendar date of the wall-clock timestamp.

    A stored table partitioned by ``day`` already has it; keeping that column
    lets day filters prune partitions.
    """
    if "day" in bars.columns:
        return bars
    return bars.withColumn("day", bar_day(F.col("timestamp")))


def _ohlcv_aggs(ts: str = "timestamp", high: str = "high", low: str = "low") -> list[Column]:
    return [
        F.min_by("open", ts).alias("open"),
        F.max_by("close", ts).alias("close"),
        F.max(high).alias("max"),
        F.min(low).alias("min"),
        F.sum("volume").alias("volume"),
    ]


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """The daily bar per ticker and day: ticker, day, open, close, max, min, volume."""
    return with_day(bars).groupBy("ticker", "day").agg(*_ohlcv_aggs()).select(*DAILY_COLUMNS)


def daily_open(bars: DataFrame) -> DataFrame:
    """The open of each ticker's first bar of each day."""
    return with_day(bars).groupBy("ticker", "day").agg(F.min_by("open", "timestamp").alias("open"))


def daily_close(bars: DataFrame) -> DataFrame:
    """The close of each ticker's last bar of each day (NaN kept)."""
    return with_day(bars).groupBy("ticker", "day").agg(F.max_by("close", "timestamp").alias("close"))


def daily_extremes(bars: DataFrame) -> DataFrame:
    """Highest high, lowest low and total volume per ticker and day."""
    return with_day(bars).groupBy("ticker", "day").agg(
        F.max("high").alias("max"), F.min("low").alias("min"), F.sum("volume").alias("volume")
    )


def join_daily_parts(opens: DataFrame, closes: DataFrame, extremes: DataFrame) -> DataFrame:
    """Assemble daily bars from their parts, joined one-to-one on ticker and day.

    The three inputs are aggregates on the same key, so they arrive
    hash-partitioned alike and the joins add no shuffle.
    """
    keys = ["ticker", "day"]
    return opens.join(closes, keys).join(extremes, keys).select(*DAILY_COLUMNS)


def sort_daily(daily: DataFrame) -> DataFrame:
    """Daily bars ordered by ticker (binary order), then day."""
    return daily.orderBy("ticker", "day")


def bars_at_interval(bars: DataFrame, interval: str = "hour") -> DataFrame:
    """Roll bars up to ``hour`` (or ``minute``) buckets per ticker.

    A bucket starts on the clock hour (minute), wall clock. ``ext_hours`` is
    true when every non-null flag in the bucket is true, false when any is
    false, and null when all are null.
    """
    bucketed = bars.withColumn("bucket", bucket_start(F.col("timestamp"), interval))
    rolled = bucketed.groupBy("ticker", "bucket").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.bool_and("ext_hours").alias("ext_hours"),
    )
    return rolled.select(
        "ticker", F.col("bucket").alias("timestamp"), "open", "high", "low", "close", "volume", "ext_hours"
    )


def session_of(ext_hours: Column) -> Column:
    """``regular`` for a false flag, ``extended`` for true, ``unknown`` for null."""
    return F.when(ext_hours, F.lit("extended")).when(~ext_hours, F.lit("regular")).otherwise(F.lit("unknown"))


def session_ohlcv(bars: DataFrame) -> DataFrame:
    """Daily bars split into regular-hours, extended-hours and unflagged sessions."""
    sessions = with_day(bars).withColumn("session", session_of(F.col("ext_hours")))
    return sessions.groupBy("ticker", "day", "session").agg(
        *_ohlcv_aggs(), F.count(F.lit(1)).alias("bars")
    )


def daily_bar_counts(bars: DataFrame) -> DataFrame:
    """Per ticker-day: bars, extended, regular and unflagged counts, first and last bar time."""
    return with_day(bars).groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("ext_hours")).alias("extended"),
        F.count_if(~F.col("ext_hours")).alias("regular"),
        F.count_if(F.col("ext_hours").isNull()).alias("unflagged"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )


def daily_vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted average price per ticker and day.

    Each bar is priced at its typical price ``(high + low + close) / 3`` and
    weighted by its volume; ``vwap`` is null for a day without volume. Also
    returns the day's volume and bar count.
    """
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    sums = with_day(bars).groupBy("ticker", "day").agg(
        F.sum(typical * F.col("volume")).alias("pv"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return sums.select("ticker", "day", F.try_divide(F.col("pv"), F.col("volume")).alias("vwap"), "volume", "bars")


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: bar count, day count, first and last bar time.

    Rolled up in two steps, ticker-day first, so a ticker holding a large
    share of all bars still reaches the final step as one row per day.
    """
    per_day = with_day(bars).groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_bar"), F.max("timestamp").alias("last_bar")
    )
    return per_day.groupBy("ticker").agg(
        F.sum("n").alias("bars"),
        F.count(F.lit(1)).alias("days"),
        F.min("first_bar").alias("first_bar"),
        F.max("last_bar").alias("last_bar"),
    )


# Reference SQL (DuckDB, tables registered as views under their names); tests
# compare the jobs above with these.

#: Daily bars of the stored table.
DAILY_OHLCV_SQL = """
SELECT ticker, CAST("timestamp" AS DATE) AS day,
       arg_min(open, "timestamp") AS open, arg_max(close, "timestamp") AS close,
       max(high) AS max, min(low) AS min, sum(volume) AS volume
FROM intraday_prices GROUP BY ticker, CAST("timestamp" AS DATE)
"""

#: Daily bars ordered by ticker, then day.
SORTED_DAILY_OHLCV_SQL = DAILY_OHLCV_SQL + "ORDER BY ticker, day\n"

#: Open of each ticker-day's first bar, by ranking.
DAILY_OPEN_SQL = """
SELECT ticker, day, open FROM (
  SELECT ticker, CAST("timestamp" AS DATE) AS day, open,
         row_number() OVER (PARTITION BY ticker, CAST("timestamp" AS DATE) ORDER BY "timestamp") AS rn
  FROM intraday_prices) WHERE rn = 1
"""

#: Close of each ticker-day's last bar, by ranking.
DAILY_CLOSE_SQL = """
SELECT ticker, day, close FROM (
  SELECT ticker, CAST("timestamp" AS DATE) AS day, close,
         row_number() OVER (PARTITION BY ticker, CAST("timestamp" AS DATE) ORDER BY "timestamp" DESC) AS rn
  FROM intraday_prices) WHERE rn = 1
"""

#: Highest high, lowest low and volume per ticker-day.
DAILY_EXTREMES_SQL = """
SELECT ticker, CAST("timestamp" AS DATE) AS day, max(high) AS max, min(low) AS min, sum(volume) AS volume
FROM intraday_prices GROUP BY ticker, CAST("timestamp" AS DATE)
"""

#: Daily bars assembled by joining the three parts.
DAILY_FROM_PARTS_SQL = f"""
WITH o AS ({DAILY_OPEN_SQL}), c AS ({DAILY_CLOSE_SQL}), x AS ({DAILY_EXTREMES_SQL})
SELECT x.ticker, x.day, o.open, c.close, x.max, x.min, x.volume
FROM o JOIN c ON o.ticker = c.ticker AND o.day = c.day JOIN x ON o.ticker = x.ticker AND o.day = x.day
"""

#: Hour bars per ticker; the flag is true when all non-null flags are true.
HOUR_BARS_SQL = """
SELECT ticker, date_trunc('hour', "timestamp") AS "timestamp",
       arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") AS close, sum(volume) AS volume, bool_and(ext_hours) AS ext_hours
FROM intraday_prices GROUP BY ticker, date_trunc('hour', "timestamp")
"""

#: Daily bars per session flag.
SESSION_OHLCV_SQL = """
SELECT ticker, CAST("timestamp" AS DATE) AS day,
       CASE WHEN ext_hours THEN 'extended' WHEN NOT ext_hours THEN 'regular' ELSE 'unknown' END AS session,
       arg_min(open, "timestamp") AS open, arg_max(close, "timestamp") AS close,
       max(high) AS max, min(low) AS min, sum(volume) AS volume, count(*) AS bars
FROM intraday_prices GROUP BY ALL
"""

#: Bar counts by flag with first and last bar time per ticker-day.
DAILY_BAR_COUNTS_SQL = """
SELECT ticker, CAST("timestamp" AS DATE) AS day, count(*) AS bars,
       count(*) FILTER (WHERE ext_hours) AS extended, count(*) FILTER (WHERE NOT ext_hours) AS regular,
       count(*) FILTER (WHERE ext_hours IS NULL) AS unflagged,
       min("timestamp") AS first_bar, max("timestamp") AS last_bar
FROM intraday_prices GROUP BY ALL
"""

#: Bars, days and first and last bar time per ticker.
TICKER_COVERAGE_SQL = """
SELECT ticker, count(*) AS bars, count(DISTINCT CAST("timestamp" AS DATE)) AS days,
       min("timestamp") AS first_bar, max("timestamp") AS last_bar
FROM intraday_prices GROUP BY ticker
"""

#: Volume-weighted typical price per ticker-day.
DAILY_VWAP_SQL = """
SELECT ticker, CAST("timestamp" AS DATE) AS day,
       CASE WHEN sum(volume) = 0 THEN NULL ELSE sum((high + low + close) / 3 * volume) / sum(volume) END AS vwap,
       sum(volume) AS volume, count(*) AS bars
FROM intraday_prices GROUP BY ticker, CAST("timestamp" AS DATE)
"""
