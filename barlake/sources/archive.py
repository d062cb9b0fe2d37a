"""Raw answer archive: write every answer whole, read archived answers back.

The archive is a folder of JSON Lines files split by outcome and run
(``status=ok|error/run_id=<run>/``), one record per answer with the body kept
byte for byte. Error answers are archived too, so a run can be audited in
full; replays read ``status=ok``.

An older archive layout, one indented JSON document per file, is read with
:func:`read_document_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators.responses import parse_responses, response_status
from barlake.schema import RESPONSE_SCHEMA

#: Timestamps are written with microseconds so answers round-trip exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Columns of an archived answer, in order (``status`` and ``run_id`` are partition columns).
ARCHIVE_COLUMNS = [f.name for f in RESPONSE_SCHEMA.fields] + ["status"]

_FILE_SCHEMA = T.StructType(
    [f for f in RESPONSE_SCHEMA.fields if f.name != "run_id"]
    + [T.StructField("status", T.StringType(), True), T.StructField("run_id", T.LongType(), True)]
)


def with_status(log: DataFrame) -> DataFrame:
    """Answers with ``status``: ``ok`` for one JSON object with ``meta`` and a ``data``
    array and no ``error`` key, else ``error``; record flaws do not matter."""
    parsed = parse_responses(log)
    return parsed.select(*[f.name for f in RESPONSE_SCHEMA.fields], response_status(parsed).alias("status"))


def distinct_answers(log: DataFrame) -> DataFrame:
    """Answers of ``log`` with their ``status``, copies of a log row once.

    Bodies move once, into ranges of ``response_id``: that brings copies
    together and, as a run's answers are logged close to each other, lets few
    tasks hold the answers of one run.
    """
    return with_status(log.repartitionByRange("response_id").dropDuplicates(["response_id"]))


def archive_responses(log: DataFrame, path: str) -> None:
    """Append every distinct answer of ``log`` to the archive folder ``path``, in compressed files."""
    (distinct_answers(log).write.mode("append").partitionBy("status", "run_id")
     .option("timestampFormat", TIMESTAMP_FORMAT).option("compression", "gzip")
     .json(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived answers of folder ``path`` with their ``status`` and ``run_id``."""
    frame = (spark.read.schema(_FILE_SCHEMA)
             .option("timestampFormat", TIMESTAMP_FORMAT)
             .option("basePath", path)
             .json(path))
    return frame.select(*ARCHIVE_COLUMNS)


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files of a one-document-per-file archive: ``path``, ``modified_at``, ``content``.

    Each file is read whole (``wholetext``), so indented documents stay
    intact; file name and time come from the file metadata.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def replay_archive(files: DataFrame) -> DataFrame:
    """Archived documents as answers: ``path``, ``modified_at``, ``status``, ``records``, ``body``.

    ``status`` follows the archive rule (empty and cut-off files are
    ``error``); ``records`` is the number of ``data`` elements of ``ok`` files.
    """
    as_log = files.select("path", "modified_at", F.col("content").alias("body"),
                          F.lit(None).cast("string").alias("transport_error"))
    parsed = parse_responses(as_log)
    return parsed.select(
        "path", "modified_at", response_status(parsed).alias("status"),
        F.when(F.col("reason").isNull(), F.col("elements")).cast("int").alias("records"), "body",
    )
