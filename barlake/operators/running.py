"""Running totals over an ordering, computed without sending every row to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total_before(frame: DataFrame, value: str, order: list[str], bucket: str,
                         partition: list[str] | None = None) -> DataFrame:
    """``frame`` plus ``before``: the sum of ``value`` over earlier rows of the same ``partition``.

    Rows are ordered by ``order``; ``bucket`` is a coarse column that follows
    that order (a day, a minute). Bucket totals get a running sum over the
    small table of buckets, rows a running sum within their bucket, and the
    two are added. A window therefore holds one bucket's rows, or one row per
    bucket, never a whole partition of rows.
    """
    partition = partition or []
    totals = frame.groupBy(*partition, bucket).agg(F.sum(value).alias("_bucket_total"))
    prior = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition, bucket, F.coalesce(F.sum("_bucket_total").over(prior), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*partition, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = frame.join(offsets, [*partition, bucket]).withColumn(
        "before", F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))
    )
    return ranked.drop("_offset")
