"""The published ``ohlcv`` view over the stored bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Daily bars of a bar table, as a view definition; ``{table}`` is the table name.
OHLCV_VIEW_SELECT = (
    "SELECT ticker, day, min_by(open, timestamp) AS open, max_by(close, timestamp) AS close, "
    "max(high) AS max, min(low) AS min, sum(volume) AS volume FROM {table} GROUP BY ticker, day"
)


def publish_ohlcv_view(spark: SparkSession, table: str, view: str = "ohlcv", lasting: bool = False) -> DataFrame:
    """Register the daily roll-up of catalog table ``table`` under the SQL name ``view``.

    The view is defined by its query text over the catalog table, so each use
    re-reads the table and sees rows appended after it was created. A
    ``lasting`` view is stored in the catalog, for other sessions; a temporary
    view of the same name, which this session would find first, is dropped.
    """
    if lasting and "." not in view:
        spark.catalog.dropTempView(view)
        view = f"{spark.catalog.currentDatabase()}.{view}"
    spark.sql(f"CREATE OR REPLACE {'' if lasting else 'TEMP '}VIEW {view} AS " + OHLCV_VIEW_SELECT.format(table=table))
    return spark.table(view)
