"""The bar table held in a relational database, reached by JDBC URL.

Reads are split into parallel range scans on ``id``; bar times are read as
``TIMESTAMP_NTZ`` (``preferTimestampNTZ``) so wall-clock values come back
unshifted. Appends follow the same first-write-wins rule as the Parquet
table: deduplicated candidates are anti-joined with the stored keys, given
ids above the stored maximum, and appended. A second identical run appends
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import keys
from barlake.schema import BAR_COLUMNS
from barlake.session import shared_dir
from barlake.sources.files import staged


def read_bars(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partitions: int = 8) -> DataFrame:
    """The bar table ``table`` of the database at ``url``, read in ``partitions`` id ranges."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
              .options(**props).load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "preferTimestampNTZ", "true").options(**props)
    if bounds is not None and bounds[0] is not None:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", int(bounds[0]))
                  .option("upperBound", int(bounds[1]) + 1).option("numPartitions", partitions))
    return reader.load().select(*BAR_COLUMNS)


def append_new_bars(spark: SparkSession, deduped: DataFrame, url: str, table: str,
                    properties: dict | None = None) -> tuple[int, int, int]:
    """Append candidates (one row per key) whose key the database table lacks.

    Returns ``(rows_before, inserted, max_id_before)``.
    """
    shared_dir(spark)
    stored = read_bars(spark, url, table, properties)
    stats = stored.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    rows_before, max_id = int(stats["n"]), int(stats["m"] or 0)
    with staged(spark, deduped.select(*[c for c in BAR_COLUMNS if c != "id"]), "jdbc-new-bars") as frozen:
        fresh = keys.new_bars(keys.number_consecutively(frozen, max_id + 1), stored)
        (fresh.select(*BAR_COLUMNS).write.format("jdbc").option("url", url).option("dbtable", table)
         .options(**dict(properties or {})).mode("append").save())
    after = read_bars(spark, url, table, properties).where(F.col("id") > F.lit(max_id)).count()
    return rows_before, int(after), max_id
