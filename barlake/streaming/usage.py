"""Hourly counts of service calls, kept while the answer log streams in.

Answers are told apart by id in the stream's own state, without a time limit,
so a copy that arrives years later is still known. State and progress live in
``checkpoint``; a restart goes on from there. Every micro-batch writes the
counts it changed into a folder of its own, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.responses import parse_responses
from barlake.session import scoped_conf
from barlake.streaming.incremental import answer_stream

_KEY = ["hour", "reason", "code"]

#: Keeps large state on disk instead of in the executors' memory.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def calls(log: DataFrame) -> DataFrame:
    """One narrow row per log row: answer id, UTC hour of the fetch, and how the call ended."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return parse_responses(log).select("response_id", hour.alias("hour"), F.coalesce("reason", F.lit("ok")).alias("reason"), "code")


def start_usage_counts(spark: SparkSession, source: str, counts: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the calls logged under ``source`` by hour, reason and code into the folder ``counts``."""
    log = answer_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    hourly = calls(log).dropDuplicates(["response_id"]).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("calls"))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")

    writer = hourly.writeStream.outputMode("update").foreachBatch(write_changed).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with scoped_conf(spark, spark__sql__streaming__stateStore__providerClass=_STATE_STORE):
        return writer.start()


def read_usage(spark: SparkSession, counts: str) -> DataFrame:
    """The latest count of every hour, reason and code."""
    changed = spark.read.schema("hour timestamp, reason string, code string, calls long, batch_id long").parquet(counts)
    return changed.groupBy(*_KEY).agg(F.max_by("calls", "batch_id").alias("calls"))
