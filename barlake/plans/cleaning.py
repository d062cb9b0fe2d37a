"""Turn stored bars into an analysis-ready table, every bar kept or set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import minute_of_day
from barlake.functions.text import canonical_ticker
from barlake.operators.quality import bar_problems
from barlake.sources import bar_table
from barlake.sources.files import staged

#: Regular trading hours in minutes of the day: from 09:30 up to 16:00.
OPENS, CLOSES = 570, 960


def judged_bars(bars: DataFrame) -> DataFrame:
    """``bars`` with ``clean_ticker`` and ``reason``, null for a bar that stays.

    The first reason counts: ``no_ticker`` (nothing but white space),
    ``implausible`` (see :func:`barlake.operators.quality.bar_problems`) and
    ``duplicate`` (a bar without these flaws has the same clean ticker and time, and a smaller id).
    """
    flawed = F.when(F.col("clean_ticker") == "", "no_ticker").when(F.size(bar_problems()) > 0, "implausible")
    named = bars.withColumn("clean_ticker", canonical_ticker(F.col("ticker"))).withColumn("flaw", flawed)
    same_bar = Window.partitionBy("clean_ticker", "timestamp", F.col("flaw").isNull()).orderBy("id")
    placed = named.withColumn("place", F.row_number().over(same_bar))
    reason = F.coalesce("flaw", F.when(F.col("place") > 1, F.lit("duplicate")))
    return placed.withColumn("reason", reason).drop("flaw", "place")


def write_clean_bars(spark: SparkSession, bars: DataFrame, table: str, set_aside: str) -> None:
    """Append the bars that stay to the bar table ``table`` and write the others to ``set_aside`` with their reason.

    Tickers take one spelling (trimmed, upper-cased). A missing session flag is
    filled in from the time of day; flags that are present stay.
    """
    minute = minute_of_day(F.col("timestamp"))
    flag = F.coalesce(F.col("ext_hours"), (minute < OPENS) | (minute >= CLOSES))
    with staged(spark, judged_bars(bars), "judged-bars") as judged:
        judged.where("reason is not null").drop("clean_ticker").write.parquet(set_aside)
        clean = judged.where("reason is null").withColumns({"ticker": F.col("clean_ticker"), "ext_hours": flag})
        bar_table.append_rows(bar_table.to_table_rows(clean), table)
    spark.catalog.refreshTable(table)
