"""Ticker and date-window filters over stored bars.

Bounds are calendar dates of the wall-clock bar time and both are inclusive;
a null bound is open. On a table partitioned by ``day`` the filter is on
``day`` and prunes partitions; otherwise it is a half-open range on
``timestamp``, which Parquet row-group statistics can skip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import day_start

#: The ``latest`` window is the single day this many calendar days before the run date.
LATEST_LAG_DAYS = 4


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    raise TypeError(f"expected a date, got {value!r}")


def date_window(bars: DataFrame, date_from=None, date_to=None) -> Column:
    """Predicate: the bar's calendar date lies within the inclusive bounds."""
    cond = F.lit(True)
    if "day" in bars.columns:
        if date_from is not None:
            cond = cond & (F.col("day") >= _as_date(date_from))
        if date_to is not None:
            cond = cond & (F.col("day") <= _as_date(date_to))
        return cond
    if date_from is not None:
        cond = cond & (F.col("timestamp") >= day_start(_as_date(date_from)))
    if date_to is not None:
        cond = cond & (F.col("timestamp") < day_start(F.date_add(_as_date(date_to), 1)))
    return cond


def ticker_filter(tickers) -> Column:
    """Predicate: the ticker is listed (exact text); ``None`` lists every ticker."""
    if tickers is None:
        return F.lit(True)
    return F.col("ticker").isin(list(tickers))


def select_range(bars: DataFrame, tickers=None, date_from=None, date_to=None) -> DataFrame:
    """Bars of the listed tickers between two inclusive dates, columns unchanged."""
    return bars.where(ticker_filter(tickers) & date_window(bars, date_from, date_to))


def latest_day(as_of, lag_days: int = LATEST_LAG_DAYS) -> Column:
    """The day ``lag_days`` calendar days before ``as_of`` (trading calendars ignored)."""
    return F.date_sub(_as_date(as_of), lag_days)


def select_latest(bars: DataFrame, tickers=None, as_of=None, lag_days: int = LATEST_LAG_DAYS) -> DataFrame:
    """Bars of the single day ``lag_days`` before the run date ``as_of`` (default: today)."""
    base = F.current_date() if as_of is None else _as_date(as_of)
    day = F.date_sub(base, lag_days)
    return select_range(bars, tickers, day, day)


# Reference SQL (DuckDB) for the default windows; tests compare the jobs with these.

#: Stored bars dated 2025-03-03 to 2025-03-14, all tickers.
RANGE_BARS_SQL = """
SELECT * FROM intraday_prices
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-14'
"""

#: Stored bars of 2025-06-09, four days before the run date 2025-06-13.
LATEST_BARS_SQL = """
SELECT * FROM intraday_prices WHERE CAST("timestamp" AS DATE) = DATE '2025-06-13' - 4
"""

_DAILY_OF = """
SELECT ticker, CAST("timestamp" AS DATE) AS day,
       arg_min(open, "timestamp") AS open, arg_max(close, "timestamp") AS close,
       max(high) AS max, min(low) AS min, sum(volume) AS volume
FROM ({bars}) GROUP BY ticker, CAST("timestamp" AS DATE)
"""

#: Daily bars over the default range, in ticker and day order.
RANGE_DAILY_OHLCV_SQL = _DAILY_OF.format(bars=RANGE_BARS_SQL) + "ORDER BY ticker, day\n"

#: Daily bars of the default latest day.
LATEST_DAILY_OHLCV_SQL = _DAILY_OF.format(bars=LATEST_BARS_SQL)
