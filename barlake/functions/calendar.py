"""Calendar expressions on wall-clock bar times.

Bar times are ``TIMESTAMP_NTZ``; these helpers never consult the session time
zone, so daylight-saving gaps cannot move a bar to another hour or day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A Monday, the origin for counting weekdays.
_MONDAY = "1970-01-05"


def bar_day(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return ts.cast("date")


def day_start(day: Column) -> Column:
    """Midnight at the start of ``day`` as a wall-clock timestamp."""
    return day.cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def minute_start(ts: Column) -> Column:
    """Start of the minute holding ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def bucket_start(ts: Column, interval: str) -> Column:
    """Start of the ``minute`` or ``hour`` bucket holding ``ts``."""
    if interval == "hour":
        return hour_start(ts)
    if interval == "minute":
        return minute_start(ts)
    raise ValueError(f"unknown interval {interval!r}; use 'minute' or 'hour'")


def near_dates(ts: Column, days: list[dt.date], most: int = 64) -> Column:
    """Whether ``ts`` lies in one of at most ``most`` date ranges that cover ``days``.

    Plain bounds on the column reach a file scan, which then skips row groups;
    a cast to a date does not. Ranges part at the widest gaps, so few dates in between are let in.
    """
    ordered = sorted(set(days))
    gaps = [i for i in range(1, len(ordered)) if ordered[i] - ordered[i - 1] > dt.timedelta(days=1)]
    cuts = sorted(sorted(gaps, key=lambda i: ordered[i - 1] - ordered[i])[: most - 1])
    ranges = [(ordered[a], ordered[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(ordered)])] if ordered else []
    inside = [(ts >= day_start(F.lit(first))) & (ts < day_start(F.date_add(F.lit(last), 1))) for first, last in ranges]
    return reduce(lambda a, b: a | b, inside) if inside else F.lit(False)


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight, 0 to 1439."""
    return F.hour(ts) * 60 + F.minute(ts)


def weekdays_before(day: Column) -> Column:
    """Number of Monday-to-Friday dates before ``day``, counted from a fixed Monday.

    Differences of this count give the weekdays in a half-open date range.
    """
    offset = F.datediff(day, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(offset / 7)
    return (weeks * 5 + F.least(F.pmod(offset, F.lit(7)), F.lit(5))).cast("int")


def weekdays_between(day_before: Column, day_after: Column) -> Column:
    """Monday-to-Friday dates strictly between two dates (0 when none lie between)."""
    return F.greatest(weekdays_before(day_after) - weekdays_before(F.date_add(day_before, 1)), F.lit(0))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant (``TIMESTAMP``) in UTC, whatever the session time zone."""
    micros, day = F.unix_micros(ts), 86_400_000_000
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(micros / day).cast("int"), F.lit(0), F.lit(0), (F.pmod(micros, F.lit(day)) / 1_000_000).cast("decimal(18,6)"))
    return F.date_format(wall, pattern)
