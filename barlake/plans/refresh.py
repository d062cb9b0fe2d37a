"""A stored daily-bar table kept current by recomputing only touched ticker-days.

The daily table is partitioned by ``day``. A refresh recomputes the daily
bars of the touched ticker-days from the bar table (reading only the touched
day partitions), keeps the other ticker-days of those days as they are, and
overwrites just those day partitions (dynamic partition overwrite). Days the
load did not touch are not read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.daily import daily_ohlcv
from barlake.operators.keys import on_days
from barlake.schema import DAILY_COLUMNS
from barlake.session import dynamic_partition_overwrite, shared_dir
from barlake.sources.bar_table import by_day_for_write, to_table_rows
from barlake.sources.files import staged

_DAILY_DDL = "ticker STRING, open DOUBLE, close DOUBLE, max DOUBLE, min DOUBLE, volume DOUBLE, day DATE"
_STORED_ORDER = ["ticker", "open", "close", "max", "min", "volume", "day"]


def create_daily_table(spark: SparkSession, name: str, location: str, bars: DataFrame) -> DataFrame:
    """Create the daily table ``name`` at ``location`` from the daily bars of ``bars``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_DAILY_DDL}) USING parquet PARTITIONED BY (day) "
              f"LOCATION '{location}'")
    daily = daily_ohlcv(bars).select(*_STORED_ORDER)
    by_day_for_write(daily).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return read_daily_table(spark, name)


def read_daily_table(spark: SparkSession, name: str) -> DataFrame:
    """The daily table in published column order."""
    return spark.table(name).select(*DAILY_COLUMNS)


def refresh_daily(spark: SparkSession, bar_table_name: str, daily_table: str, touched: DataFrame,
                  base: str | None = None) -> int:
    """Recompute the daily bars of the ``touched`` (ticker, day) pairs; returns the pairs refreshed.

    ``base`` is the location of older stored bars that lie outside the bar table.
    """
    shared_dir(spark)
    with staged(spark, touched.select("ticker", "day").distinct(), "touched") as pairs:
        days = [r["day"] for r in pairs.select("day").distinct().collect()]
        if not days:
            return 0
        spark.catalog.refreshTable(bar_table_name)
        spark.catalog.refreshTable(daily_table)
        bars = on_days(spark.table(bar_table_name), days)
        if base:
            bars = bars.unionByName(to_table_rows(on_days(spark.read.parquet(base), days)))
        fresh = daily_ohlcv(bars.join(pairs, ["ticker", "day"], "left_semi"))
        kept = read_daily_table(spark, daily_table).where(F.col("day").isin(days)).join(
            pairs, ["ticker", "day"], "left_anti"
        )
        # The new day partitions are staged first: they are computed from the
        # partitions about to be overwritten.
        with staged(spark, kept.unionByName(fresh).select(*_STORED_ORDER), "daily") as merged, \
                dynamic_partition_overwrite(spark):
            by_day_for_write(merged).write.insertInto(daily_table, overwrite=True)
        spark.catalog.refreshTable(daily_table)
        return pairs.count()
