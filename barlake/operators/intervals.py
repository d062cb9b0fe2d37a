"""Telling minute bars from hour bars, and evenly spaced series of the minute bars.

The stored table keeps both kinds side by side without saying which is which,
so a day that holds both counts its volume twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import bar_day, hour_start, minute_start
from barlake.schema import BAR_COLUMNS, BAR_KEY, PRICE_VALUES


def on_the_hour(ts: Column) -> Column:
    """Whether a wall-clock time is exactly a full hour, as the start of every hour bar is."""
    return ts == hour_start(ts)


def with_interval(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Stored bars with their ``interval``, ``minute`` or ``hour``; the first rule that decides counts.

    A bar off the full hour is a minute bar. Otherwise it is what the service
    was asked for when it sent these very values, unless both were asked for.
    Otherwise it is a minute bar if its ticker has bars off the full hour on
    that date. ``received`` are valid records with the ``interval`` of their
    request. Only bars on the full hour, at most 24 a day and ticker, are joined,
    by merge joins: Spark takes the records for few and would broadcast them.
    """
    when = F.col("timestamp")
    bars = stored.select(*BAR_COLUMNS)
    between, hourly = bars.where(~on_the_hour(when)), bars.where(on_the_hour(when))
    asked = received.where(F.col("interval").isin("minute", "hour") & on_the_hour(when)).groupBy(*BAR_KEY, *PRICE_VALUES).agg(
        F.min("interval").alias("asked"), F.max("interval").alias("also_asked")).where("asked = also_asked").drop("also_asked")
    minute_days = between.select("ticker", bar_day(when).alias("day")).distinct().withColumn("from_day", F.lit("minute"))
    told = hourly.join(asked.hint("merge"), [*BAR_KEY, *PRICE_VALUES], "left").withColumn("day", bar_day(when)).join(
        minute_days.hint("merge"), ["ticker", "day"], "left")
    interval = F.coalesce("asked", "from_day", F.lit("hour"))
    return between.withColumn("interval", F.lit("minute")).unionByName(told.select(*BAR_COLUMNS, interval.alias("interval")))


def minute_grid(bars: DataFrame) -> DataFrame:
    """One row per ticker and clock minute between its first and last bar of a date, gaps ``filled``.

    A minute without bars takes the close of the latest minute before it and
    a volume of 0. Nothing is carried to another date. Gaps are filled from rolled-up
    minutes, so a window holds at most the 1,440 minutes of one ticker-day.
    """
    placed = F.struct("timestamp", "id")
    minutes = bars.groupBy("ticker", minute_start(F.col("timestamp")).alias("minute")).agg(
        F.min_by("open", placed).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", placed).alias("close"), F.sum("volume").alias("volume"))
    day, step = Window.partitionBy("ticker", bar_day(F.col("minute"))).orderBy("minute"), F.expr("INTERVAL '1' MINUTE")
    until = F.coalesce(F.lead("minute").over(day) - step, F.col("minute"))
    grid = minutes.withColumn("until", until).withColumn("timestamp", F.explode(F.sequence("minute", "until", step)))
    filled = F.col("timestamp") > F.col("minute")
    carried = [F.when(filled, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    return grid.select("ticker", "timestamp", *carried, F.when(filled, 0.0).otherwise(F.col("volume")).alias("volume"),
                       filled.alias("filled"))
