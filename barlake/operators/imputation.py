"""Learn the session flag from stored bars and fill it in where it is null.

The flag marks bars outside regular trading hours, so it is a function of
the bar's time of day. The model is the share of flagged bars per minute of
the day among labelled bars (at most 1,440 rows, so it is broadcast), backed
off to the hour of the day and then to the overall share for minutes never
seen. A bar is predicted flagged when the share is at least one half. A few
wrong labels cannot outvote the rest of their minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import minute_of_day

#: Minutes in a day: the model never has more rows than this.
MINUTES_PER_DAY = 1440


def fit_session_model(labelled: DataFrame) -> DataFrame:
    """Flag share per minute of day (``minute``, ``hour``, ``share``, ``n``) from bars with a flag."""
    rows = labelled.where(F.col("ext_hours").isNotNull()).select(
        minute_of_day(F.col("timestamp")).alias("minute"), F.col("ext_hours").cast("double").alias("y")
    )
    return rows.groupBy("minute").agg(F.avg("y").alias("share"), F.count(F.lit(1)).alias("n")).select(
        "minute", (F.col("minute") / 60).cast("int").alias("hour"), "share", "n"
    )


def complete_model(model: DataFrame) -> DataFrame:
    """One row per minute of the day (``minute``, ``share``) with back-off filled in.

    Minutes without labelled bars take their hour's share, then the overall
    share. The table has exactly 1,440 rows whatever the data size.
    """
    by_hour = model.groupBy("hour").agg((F.sum(F.col("share") * F.col("n")) / F.sum("n")).alias("hour_share"))
    minutes = model.sparkSession.range(MINUTES_PER_DAY).select(
        F.col("id").cast("int").alias("minute"), (F.col("id") / 60).cast("int").alias("hour")
    )
    filled = minutes.join(model.select("minute", "share", "n"), "minute", "left").join(by_hour, "hour", "left")
    everything = Window.partitionBy()
    overall = F.sum(F.col("share") * F.col("n")).over(everything) / F.sum("n").over(everything)
    return filled.select(
        "minute", F.coalesce(F.col("share"), F.col("hour_share"), overall, F.lit(0.0)).alias("share")
    )


def predict_session(bars: DataFrame, model: DataFrame) -> DataFrame:
    """``bars`` with ``ext_hours_pred`` from the minute model (see :func:`complete_model`)."""
    keyed = bars.withColumn("minute", minute_of_day(F.col("timestamp")))
    joined = keyed.join(F.broadcast(complete_model(model)), "minute", "left")
    return joined.withColumn("ext_hours_pred", F.col("share") >= F.lit(0.5)).drop("minute", "share")


def ext_hours_imputation(bars: DataFrame) -> DataFrame:
    """Predicted flag (``id``, ``ext_hours_pred``) for every stored bar with a null flag."""
    model = fit_session_model(bars)
    unlabelled = bars.where(F.col("ext_hours").isNull()).select("id", "timestamp")
    return predict_session(unlabelled, model).select("id", "ext_hours_pred")
