"""Reports over daily bars and stored bars: rankings, returns, gaps, sketches.

Window functions here run over daily rows (one per ticker-day), never over
raw bars, so a window partition is at most one row per calendar day of a
ticker, or one row per ticker of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import weekdays_between
from barlake.operators.daily import with_day
from barlake.operators.watchlists import is_price


def top_volume_tickers(daily: DataFrame, k: int = 5) -> DataFrame:
    """For each day, the ``k`` ticker-days with the largest volume.

    Ranked by volume descending (NaN above every number), ties by ticker in
    binary order. ``row_number() <= k`` lets Spark cut each day to ``k`` rows
    before and after the shuffle.
    """
    by_day = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("ticker").asc())
    ranked = daily.select("day", "ticker", "volume", F.row_number().over(by_day).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "ticker", "volume")


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close return of each ticker-day from the ticker's previous bar day.

    ``ret = close / prev_close - 1``; null when ``prev_close`` is 0, NaN when
    either close is NaN. Gaps are not filled; a ticker's first day has no row.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("day")
    paired = daily.select(
        "ticker", "day", "close",
        F.lag("day").over(by_ticker).alias("prev_day"),
        F.lag("close").over(by_ticker).alias("prev_close"),
    ).where(F.col("prev_day").isNotNull())
    return paired.select(
        "ticker", "day", "prev_day", "close", "prev_close",
        (F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0)).alias("ret"),
    )


def ticker_risk(daily: DataFrame) -> DataFrame:
    """Each ticker's whole history: days, total return, volatility, and the deepest fall from a peak with its dates.

    Only closes that are finite numbers above 0 count. The running peak carries
    the latest day on which it was reached; of equally deep falls the earliest
    counts. A history that never falls has a ``max_drawdown`` of 0 and no dates.
    """
    priced = daily.where(is_price(F.col("close"))).select("ticker", "day", "close")
    by_day = Window.partitionBy("ticker").orderBy("day")
    peaked = priced.withColumns({
        "ret": F.col("close") / F.lag("close").over(by_day) - 1,
        "peak": F.max(F.struct("close", "day")).over(by_day)})
    fall = F.struct((1 - F.col("close") / F.col("peak.close")).alias("depth"), (-F.unix_date("day")).alias("early"),
                    "day", F.col("peak.day").alias("peak_day"))
    summed = peaked.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("volatility"), F.max(fall).alias("worst"))
    fell = F.col("worst.depth") > 0
    return summed.select("ticker", "days", "total_return", "volatility", F.col("worst.depth").alias("max_drawdown"),
                         F.when(fell, F.col("worst.peak_day")).alias("peak_day"), F.when(fell, F.col("worst.day")).alias("trough_day"))


def bar_days(bars: DataFrame) -> DataFrame:
    """Distinct (ticker, day) pairs with bars."""
    return with_day(bars).select("ticker", "day").distinct()


def bar_day_gaps(bars: DataFrame) -> DataFrame:
    """Missing weekdays between consecutive bar days of each ticker.

    One row per consecutive pair of a ticker's bar days with at least one
    Monday-to-Friday date strictly between them. Holidays are unknown and
    count as missing.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("day")
    pairs = bar_days(bars).select(
        "ticker", F.lag("day").over(by_ticker).alias("day_before"), F.col("day").alias("day_after")
    ).where(F.col("day_before").isNotNull())
    gaps = pairs.withColumn("missing_weekdays", weekdays_between(F.col("day_before"), F.col("day_after")))
    return gaps.where(F.col("missing_weekdays") > 0)


def stale_tickers(bars: DataFrame, newest_day) -> DataFrame:
    """Tickers whose newest bar day lags ``newest_day`` (the table's newest bar day).

    ``weekdays_behind`` counts Monday-to-Friday dates after the ticker's last
    bar day up to and including ``newest_day``; tickers up to date are left
    out. The ticker's last day comes from a two-step roll-up (ticker-day,
    then ticker), so a hot ticker arrives at the last step as one row per day.
    Without any bar (``newest_day`` None) there are no rows.
    """
    last = with_day(bars).groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("n")).groupBy("ticker").agg(
        F.max("day").alias("last_day")
    )
    newest = F.lit(newest_day).cast("date")
    behind = weekdays_between(F.col("last_day"), F.date_add(newest, 1))
    return last.select("ticker", "last_day", newest.alias("table_last_day"), behind.alias("weekdays_behind")) \
        .where(F.col("weekdays_behind") > 0)


def approx_distinct_tickers_daily(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per day (HyperLogLog++, relative error ``rsd``)."""
    return with_day(bars).groupBy("day").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers_est")
    )


def approx_volume_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of bar volume per ticker.

    ``percentile_approx`` merges per-partition sketches, so a ticker holding a
    large share of the bars is summarised map-side. NaN volumes rank last: they
    enter the sketch as +infinity and a quantile landing on them reads NaN.
    """
    ranked = bars.select(
        "ticker",
        F.when(F.isnan("volume"), F.lit(float("inf"))).otherwise(F.col("volume")).alias("v"),
        F.isnan("volume").alias("is_nan"),
    )
    sketch = ranked.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("v", [0.5, 0.99], accuracy).alias("q"),
        F.bool_or("is_nan").alias("has_nan"),
    )

    def restore(q):
        return F.when(F.col("has_nan") & (q == F.lit(float("inf"))), F.lit(float("nan"))).otherwise(q)

    return sketch.select(
        "ticker", "bars", restore(F.col("q")[0]).alias("p50"), restore(F.col("q")[1]).alias("p99")
    )


# Reference SQL (DuckDB); tests compare the jobs with these.

_DAILY = """
SELECT ticker, CAST("timestamp" AS DATE) AS day,
       arg_min(open, "timestamp") AS open, arg_max(close, "timestamp") AS close, sum(volume) AS volume
FROM intraday_prices GROUP BY ticker, CAST("timestamp" AS DATE)
"""

#: Five largest daily volumes per day.
TOP_VOLUME_TICKERS_SQL = f"""
SELECT day, rank, ticker, volume FROM (
  SELECT day, ticker, volume,
         CAST(row_number() OVER (PARTITION BY day ORDER BY volume DESC, ticker) AS INTEGER) AS rank
  FROM ({_DAILY})) WHERE rank <= 5
"""

#: Close-to-close returns from the previous bar day.
DAILY_RETURNS_SQL = f"""
SELECT ticker, day, prev_day, close, prev_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS ret
FROM (SELECT ticker, day, close,
             lag(day) OVER (PARTITION BY ticker ORDER BY day) AS prev_day,
             lag(close) OVER (PARTITION BY ticker ORDER BY day) AS prev_close
      FROM ({_DAILY}))
WHERE prev_day IS NOT NULL
"""

#: Missing weekdays between consecutive bar days, counted date by date.
BAR_DAY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT ticker, CAST("timestamp" AS DATE) AS day FROM intraday_prices),
p AS (SELECT ticker, lag(day) OVER (PARTITION BY ticker ORDER BY day) AS day_before, day AS day_after FROM d),
g AS (SELECT ticker, day_before, day_after,
             (SELECT count(*) FROM range(CAST(day_before AS TIMESTAMP) + INTERVAL 1 DAY,
                                         CAST(day_after AS TIMESTAMP), INTERVAL 1 DAY) t(x)
              WHERE isodow(x) <= 5) AS missing_weekdays
      FROM p WHERE day_before IS NOT NULL)
SELECT ticker, day_before, day_after, CAST(missing_weekdays AS INTEGER) AS missing_weekdays FROM g
WHERE missing_weekdays > 0
"""

#: Tickers lagging the table's newest bar day, in weekdays.
STALE_TICKERS_SQL = """
WITH d AS (SELECT ticker, max(CAST("timestamp" AS DATE)) AS last_day,
                  (SELECT max(CAST("timestamp" AS DATE)) FROM intraday_prices) AS table_last_day
           FROM intraday_prices GROUP BY ticker),
g AS (SELECT ticker, last_day, table_last_day,
             (SELECT count(*) FROM range(CAST(last_day AS TIMESTAMP) + INTERVAL 1 DAY,
                                         CAST(table_last_day AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
              WHERE isodow(x) <= 5) AS weekdays_behind
      FROM d)
SELECT ticker, last_day, table_last_day, CAST(weekdays_behind AS INTEGER) AS weekdays_behind FROM g
WHERE weekdays_behind > 0
"""

#: Deepest fall from a peak by comparing every day with all days before it.
TICKER_RISK_SQL = f"""
WITH d AS (SELECT ticker, day, close FROM ({_DAILY}) WHERE isfinite(close) AND close > 0),
r AS (SELECT ticker, day, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS ret FROM d),
p AS (SELECT a.ticker, a.day, 1 - any_value(a.close) / max(b.close) AS fall, max(b.close) AS peak
      FROM d a JOIN d b ON a.ticker = b.ticker AND b.day <= a.day GROUP BY a.ticker, a.day),
w AS (SELECT ticker, max(fall) AS max_drawdown FROM p GROUP BY ticker),
t AS (SELECT w.ticker, w.max_drawdown, min(p.day) AS trough_day, arg_min(p.peak, p.day) AS peak
      FROM w JOIN p ON w.ticker = p.ticker AND w.max_drawdown = p.fall GROUP BY ALL),
k AS (SELECT t.ticker, max(d.day) AS peak_day FROM t JOIN d ON t.ticker = d.ticker AND d.day <= t.trough_day AND d.close = t.peak
      GROUP BY t.ticker)
SELECT r.ticker, count(*) AS days, arg_max(r.close, r.day) / arg_min(r.close, r.day) - 1 AS total_return,
       stddev_samp(r.ret) AS volatility, any_value(t.max_drawdown) AS max_drawdown,
       any_value(CASE WHEN t.max_drawdown > 0 THEN k.peak_day END) AS peak_day,
       any_value(CASE WHEN t.max_drawdown > 0 THEN t.trough_day END) AS trough_day
FROM r JOIN t ON r.ticker = t.ticker JOIN k ON r.ticker = k.ticker GROUP BY r.ticker
"""
