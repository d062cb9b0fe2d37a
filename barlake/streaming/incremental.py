"""Streaming load: newly logged answers keep adding their unseen bars to the table.

The answer log is read as a file stream; every micro-batch is loaded with
:func:`barlake.plans.load.load_bars` inside ``foreachBatch``. The bar table
itself is the state: its key anti-join makes a replayed micro-batch append
nothing, so no watermark is needed and late backfills are still accepted,
exactly as a batch load would accept them. Rejects go to ``reject_path``
under ``batch_id=<n>``; a replayed micro-batch overwrites its own partition,
so no reject is written twice. Stream progress lives in ``checkpoint`` and a
restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.plans.load import load_bars
from barlake.schema import REJECT_SCHEMA, RESPONSE_SCHEMA
from barlake.sources.files import exists, stream_location


def answer_stream(spark: SparkSession, source: str, source_format: str = "parquet", max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: str | None = None) -> DataFrame:
    """The answers under ``source``, a folder that receives files or a single file, as a stream.

    ``max_files_per_trigger`` and ``max_bytes_per_trigger`` (such as ``"10g"``; one of the two) bound a micro-batch.
    """
    folder, name_filter = stream_location(spark, source)
    reader = spark.readStream.schema(RESPONSE_SCHEMA).format(source_format)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)


def start_incremental_load(spark: SparkSession, source: str, table: str, checkpoint: str, reject_path: str,
                           available_now: bool = True, source_format: str = "parquet",
                           max_files_per_trigger: int | None = None,
                           max_bytes_per_trigger: str | None = None,
                           base: str | None = None) -> StreamingQuery:
    """Start streaming the answers under ``source`` into bar table ``table``.

    ``source`` is a folder that receives answer files, or a single file.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps polling for new files. Micro-batches are bounded as in
    :func:`answer_stream`. ``base`` locates older stored bars (see ``load_bars``).
    """
    log = answer_stream(spark, source, source_format, max_files_per_trigger, max_bytes_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_bars(batch.sparkSession, batch, table, reject_path=reject_path, batch_id=batch_id, base=base)

    writer = log.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    """Rejects the streaming load set aside: one row per bad answer or bad record."""
    if not exists(spark, reject_path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.parquet(reject_path).select(*REJECT_SCHEMA.fieldNames())
