"""Tables derived from the stored bars that put right what loads leave as it is.

Loads never change a stored bar and never say whether it covers a minute or an
hour. These jobs write corrected copies; the stored bars stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.history import revisions
from barlake.operators.intervals import with_interval
from barlake.schema import BAR_COLUMNS, PRICE_VALUES
from barlake.sources import bar_table
from barlake.sources.files import staged


def write_revised_bars(spark: SparkSession, bars: DataFrame, received: DataFrame, table: str, replaced: str) -> None:
    """Append ``bars`` to the bar table ``table`` with the service's later corrections applied.

    ``replaced`` receives one row per corrected bar: its ``id``, the values it
    had, and ``revised_by``, the answer that corrected it.
    """
    with staged(spark, revisions(bars, received), "revisions") as found:
        found.select("id", "held.*", "revised_by").write.parquet(replaced)
        latest = bars.join(found.select("id", "latest"), "id", "left")
        values = {c: F.when(F.col("latest").isNull(), F.col(c)).otherwise(F.col(f"latest.{c}")) for c in PRICE_VALUES}
        bar_table.append_rows(bar_table.to_table_rows(latest.withColumns(values)), table)
    spark.catalog.refreshTable(table)


def write_split_bars(spark: SparkSession, bars: DataFrame, received: DataFrame, minute_table: str, hour_table: str) -> None:
    """Append the minute bars among ``bars`` to one bar table and the hour bars to another."""
    with staged(spark, with_interval(bars, received), "bar-intervals") as told:
        for interval, table in (("minute", minute_table), ("hour", hour_table)):
            part = told.where(F.col("interval") == interval).select(*BAR_COLUMNS)
            bar_table.append_rows(bar_table.to_table_rows(part), table)
            spark.catalog.refreshTable(table)
