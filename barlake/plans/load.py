"""Idempotent, first-write-wins loads of bar batches into the stored table.

A load:

1. validates answers and records; rejects are written aside (or, for an
   all-or-nothing load, any reject stops the load before anything is written);
2. keeps the first arrival of each ``(ticker, timestamp)`` in the batch;
3. drops keys already stored, reading only the key columns of the days the
   batch touches (the table is partitioned by day);
4. gives the new rows distinct, compact ids above every stored id and appends them.

Loading the same batch again appends nothing. A load that crashed mid-write
is completed by rerunning it: the anti-join skips what already landed.

Bodies are parsed once into a narrow staged copy in the shared folder, from
which counts, rejects and candidates are read; the deduplicated batch is
staged again before the anti-join. Staging cuts lineage (a lost executor
does not re-parse the answers), fixes the row order that id assignment sees,
and lets the batch's day list be read cheaply.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import keys, responses
from barlake.schema import AUDIT_COLUMNS, REJECT_SCHEMA
from barlake.session import dynamic_partition_overwrite, shared_dir
from barlake.sources import bar_table
from barlake.sources.files import exists, kept, staged

LOADED = "loaded"
EMPTY = "empty"
REJECTED = "rejected"


@dataclass
class LoadReport:
    """Outcome of one load: "inserted of offered" plus table sizes."""

    status: str
    rows_before: int
    offered: int
    inserted: int
    rows_after: int
    rejected: int
    max_id_before: int

    def as_row(self) -> dict:
        return asdict(self)


def rejects_from(batch: DataFrame) -> DataFrame:
    """Rejected answers (``pos``, ``field`` null) and records (``code``, ``detail`` null), copies once."""
    bad_answers = batch.where(F.col("reason").isNotNull()).dropDuplicates(["response_id"]).select(
        "response_id", "run_id", F.lit(None).cast("int").alias("pos"), "reason",
        F.lit(None).cast("string").alias("field"), "code", "detail",
    )
    bad_records = batch.where(F.col("bad_reason").isNotNull()).dropDuplicates(["response_id", "pos"]).select(
        "response_id", "run_id", "pos", F.col("bad_reason").alias("reason"), F.col("bad_field").alias("field"),
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("detail"),
    )
    return bad_answers.unionByName(bad_records).select(*REJECT_SCHEMA.fieldNames())


def reject_rows(log: DataFrame) -> DataFrame:
    """Rejects of the answers ``log``: one row per bad answer and per bad record."""
    return rejects_from(responses.staged_answers(log))


def candidates_from(batch: DataFrame) -> DataFrame:
    """Valid records of a staged batch with their sortable ``arrival`` order, copies kept."""
    valid = batch.where(F.col("pos").isNotNull() & F.col("bad_reason").isNull())
    return valid.withColumn("arrival", F.struct("fetched_at", "response_id", "pos"))


def parsed_once(log: DataFrame) -> DataFrame:
    """Staged rows of ``log`` written to the shared folder, for jobs that read them several times."""
    return kept(log.sparkSession, responses.staged_answers(log), "answers")


def counts_from(batch: DataFrame) -> dict:
    """Counts of a staged batch: answers, bad answers, records, bad and valid records (copies once).

    An answer's record count is its largest ``pos`` plus one, which copies
    of the answer cannot change.
    """
    per_answer = batch.groupBy("response_id").agg(
        F.max(F.col("reason").isNotNull()).alias("bad"), F.max("pos").alias("last_pos")
    )
    row = per_answer.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("bad").alias("bad_responses"),
        F.coalesce(F.sum(F.col("last_pos") + 1), F.lit(0)).alias("records"),
    ).first()
    counts = {k: int(row[k]) for k in ("responses", "bad_responses", "records")}
    counts["bad_records"] = batch.where(F.col("bad_reason").isNotNull()).select("response_id", "pos") \
        .distinct().count()
    counts["valid_records"] = counts["records"] - counts["bad_records"]
    counts["rejected"] = counts["bad_responses"] + counts["bad_records"]
    return counts


def batch_counts(log: DataFrame) -> dict:
    """Counts of the answers ``log`` (see :func:`counts_from`)."""
    return counts_from(responses.staged_answers(log))


def stored_stats(spark: SparkSession, table: str, base: str | None = None) -> tuple[int, int]:
    """``(row count, largest id)`` of ``table`` and of the older bars at ``base`` together, from file footers."""
    rows, max_id = bar_table.table_stats(spark, table)
    more, older_id = bar_table.footer_stats(spark, base) if base else (0, 0)
    return rows + more, max(max_id, older_id)


def append_new_bars(spark: SparkSession, table: str, deduped: DataFrame,
                    base: str | None = None) -> tuple[int, int, int]:
    """Append deduplicated candidates whose key is stored neither in ``table`` nor in ``base``.

    Returns ``(rows_before, inserted, max_id_before)``. ``deduped`` must hold
    one row per key (see :func:`barlake.operators.keys.dedupe_bars`).
    """
    spark.catalog.refreshTable(table)
    rows_before, max_id = stored_stats(spark, table, base)
    bars = deduped.select("ticker", "timestamp", "open", "high", "low", "close", "volume", "ext_hours")
    with staged(spark, bars, "new-bars") as frozen:
        days = keys.day_list(frozen)
        if not days:
            return rows_before, 0, max_id
        numbered = keys.number_consecutively(frozen, max_id + 1)
        fresh = keys.new_bars(numbered, spark.table(table), days)
        if base:
            fresh = keys.new_bars(fresh, spark.read.parquet(base), days)
        rows = bar_table.to_table_rows(fresh)
        bar_table.append_rows(rows, table)
    spark.catalog.refreshTable(table)
    landed = spark.table(table).where(F.col("day").isin(days) & (F.col("id") > F.lit(max_id))).count()
    return rows_before, int(landed), max_id


def write_rejects(rejects: DataFrame, reject_path: str, batch_id: int | None = None) -> None:
    """Write rejects aside as Parquet.

    With ``batch_id`` the rows go to their own ``batch_id=`` partition, which
    a rerun of the same batch overwrites, and rejects that another batch has
    already set aside are left out, so no reject is written twice.
    """
    if batch_id is None:
        rejects.write.mode("append").parquet(reject_path)
        return
    spark = rejects.sparkSession
    if exists(spark, reject_path):
        ids = rejects.agg(F.min("response_id").alias("low"), F.max("response_id").alias("high")).first()
        known = spark.read.parquet(reject_path).where(F.col("batch_id") != int(batch_id)).where(
            F.col("response_id").between(ids["low"], ids["high"])).select(
            F.col("response_id").alias("_id"), F.col("pos").alias("_pos"))
        rejects = rejects.join(known, (F.col("response_id") == F.col("_id")) & F.col("pos").eqNullSafe(F.col("_pos")), "left_anti")
    with dynamic_partition_overwrite(spark):
        (rejects.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").partitionBy("batch_id").parquet(reject_path))


def load_bars(spark: SparkSession, log: DataFrame, table: str, reject_path: str | None = None,
              all_or_nothing: bool = False, batch_id: int | None = None,
              base: str | None = None) -> LoadReport:
    """Load every valid bar of the answers ``log`` whose key is not stored yet.

    With ``all_or_nothing`` any rejected answer or record loads nothing
    (status ``rejected``). Otherwise rejects are set aside (written to
    ``reject_path`` when given) and the other records of the same bodies
    still load. A batch without records is skipped (status ``empty``).
    ``offered`` counts valid records, repeats included, copies of log rows once.
    Bodies are parsed once, into a staged copy that every step reads. ``base``
    is the location of older stored bars that stay where they lie: their keys
    and ids count as stored, and ``table`` receives only new rows.
    """
    shared_dir(spark)
    with staged(spark, responses.staged_answers(log), "batch") as batch:
        counts = counts_from(batch)
        if all_or_nothing and counts["rejected"]:
            rows, max_id = stored_stats(spark, table, base)
            return LoadReport(REJECTED, rows, 0, 0, rows, counts["rejected"], max_id)
        if reject_path is not None and counts["rejected"]:
            write_rejects(rejects_from(batch), reject_path, batch_id)
        if counts["valid_records"] == 0:
            rows, max_id = stored_stats(spark, table, base)
            return LoadReport(EMPTY, rows, 0, 0, rows, counts["rejected"], max_id)
        deduped = keys.dedupe_bars(candidates_from(batch))
        rows_before, inserted, max_id = append_new_bars(spark, table, deduped, base)
    return LoadReport(LOADED, rows_before, counts["valid_records"], inserted, rows_before + inserted,
                      counts["rejected"], max_id)


def audit_frame(spark: SparkSession, reports: list[LoadReport], extra: list[str] | None = None) -> DataFrame:
    """Load reports as a DataFrame with columns ``extra`` + rows_before, offered, inserted, rows_after."""
    cols = [*(extra or []), *AUDIT_COLUMNS]
    rows = [tuple(r.as_row()[c] for c in cols) for r in reports]
    schema = ", ".join(f"{c} {'string' if c == 'status' else 'bigint'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def appended_since(spark: SparkSession, table: str, max_id_before: int) -> DataFrame:
    """Rows appended after a load that started with ``max_id_before`` as the largest id."""
    spark.catalog.refreshTable(table)
    return bar_table.scan_bar_table(spark, table).where(F.col("id") > F.lit(max_id_before)).drop("day")


def _staged_documents(files: DataFrame) -> DataFrame:
    """Staged rows of archive ``files`` (path, modified_at, content), told apart by ``path``."""
    docs = files.select("path", "modified_at", F.col("content").alias("body"), F.lit(None).cast("string").alias("transport_error"))
    return responses.staged_answers(docs, ("path", "modified_at"))


def archived_records(files: DataFrame) -> DataFrame:
    """Valid records of archive ``files`` with the ``path`` and ``modified_at`` of their file and their place ``pos``."""
    return _staged_documents(files).where("pos is not null and bad_reason is null")


def load_archive_documents(spark: SparkSession, files: DataFrame, table: str,
                           reject_path: str | None = None, base: str | None = None) -> LoadReport:
    """Load the bars of one-document-per-file archive ``files`` (path, modified_at, content).

    Arrival order: files by ``modified_at``, then ``path``; records by
    position. Unreadable files (not a well-formed answer) contribute nothing
    and, like bad records, are written to ``reject_path`` with their reason.
    """
    shared_dir(spark)
    with staged(spark, _staged_documents(files), "documents") as batch:
        bad = batch.select("path", F.when(F.col("reason").isNull(), F.col("pos")).alias("pos"),
                           F.coalesce("reason", "bad_reason").alias("reason"), F.col("bad_field").alias("field")).where("reason is not null")
        valid = batch.where("pos is not null and bad_reason is null")
        rejected, offered = bad.count(), valid.count()
        if reject_path is not None:
            bad.write.mode("append").parquet(reject_path)
        if offered == 0:
            rows, max_id = stored_stats(spark, table, base)
            return LoadReport(EMPTY, rows, 0, 0, rows, rejected, max_id)
        deduped = keys.dedupe_bars(valid.withColumn("arrival", F.struct("modified_at", "path", "pos")), carry=[])
        rows_before, inserted, max_id = append_new_bars(spark, table, deduped, base)
    return LoadReport(LOADED, rows_before, offered, inserted, rows_before + inserted, rejected, max_id)
