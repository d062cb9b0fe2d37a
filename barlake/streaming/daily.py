"""Daily bars kept current while bars stream into the bar table.

The bar table's files are read as a stream; each micro-batch names the
ticker-days that received bars, and only those are recomputed in the stored
daily table (:func:`barlake.plans.refresh.refresh_daily`). Stream progress in
``checkpoint`` means a restart only looks at files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlake.plans.refresh import refresh_daily
from barlake.schema import BAR_SCHEMA

_TABLE_FILE_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("day", T.DateType(), True)])


def start_daily_refresh(spark: SparkSession, bar_table_name: str, bar_table_location: str, daily_table: str,
                        checkpoint: str, available_now: bool = True, base: str | None = None) -> StreamingQuery:
    """Stream new files of the bar table and refresh the touched ticker-days of ``daily_table``.

    ``base`` is the location of older stored bars that lie outside the bar table.
    """
    bars = (spark.readStream.schema(_TABLE_FILE_SCHEMA)
            .option("basePath", bar_table_location)
            .parquet(bar_table_location))

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_daily(batch.sparkSession, bar_table_name, daily_table, batch.select("ticker", "day"), base)

    writer = bars.writeStream.foreachBatch(refresh_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
