"""The stored bar table: a Parquet catalog table partitioned by ``day``.

Day partitions keep a load's key lookups to the days it touches and let day
filters prune. Parquet does not enforce ``NOT NULL`` or uniqueness; loads
validate records and anti-join on the key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.calendar import bar_day
from barlake.schema import BAR_COLUMNS, BAR_SCHEMA, BAR_TABLE_DDL
from barlake.session import scoped_conf
from barlake.sources.files import exists

#: Table columns in insert order (``day`` last, as the partition column).
TABLE_COLUMNS = [*BAR_COLUMNS, "day"]

#: Schema of the table's files, partition column included.
TABLE_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("day", T.DateType(), True)])


def ensure_bar_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create the bar table ``name`` if it is absent and return a scan of it.

    An existing table, and every row in it, is left untouched.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({BAR_TABLE_DDL}) USING parquet PARTITIONED BY (day){where}"
    )
    return spark.table(name)


def scan_bar_table(spark: SparkSession, name: str) -> DataFrame:
    """Every stored row with its ``day``."""
    return spark.table(name).select(*TABLE_COLUMNS)


def to_table_rows(bars: DataFrame) -> DataFrame:
    """Bars in table column order with ``day`` derived from the timestamp."""
    return bars.select(*BAR_COLUMNS, bar_day(F.col("timestamp")).alias("day"))


def by_day_for_write(rows: DataFrame) -> DataFrame:
    """Arrange rows by day for a write, in few files per day.

    Adaptive execution joins light days into one task and splits a heavy day
    over several tasks of the advisory partition size.
    """
    return rows.hint("rebalance", "day")


def append_rows(rows: DataFrame, name: str) -> None:
    """Append table rows."""
    by_day_for_write(rows.select(*TABLE_COLUMNS)).write.insertInto(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of catalog table ``name``."""
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").first()
    return row["data_type"]


def _footer_statistics(spark: SparkSession):
    """Read Parquet through the DataSource V2 reader with aggregate pushdown, for one call."""
    current = spark.conf.get("spark.sql.sources.useV1SourceList", None) or "avro,csv,json,kafka,orc,parquet,text"
    v1 = ",".join(s for s in current.split(",") if s != "parquet")
    return scoped_conf(spark, spark__sql__sources__useV1SourceList=v1, spark__sql__parquet__aggregatePushdown="true")


def table_stats(spark: SparkSession, name: str) -> tuple[int, int]:
    """``(row count, largest id)`` of the table; the id is 0 for an empty table."""
    return footer_stats(spark, table_location(spark, name), TABLE_SCHEMA)


def footer_stats(spark: SparkSession, location: str, schema: T.StructType = BAR_SCHEMA) -> tuple[int, int]:
    """``(row count, largest id)`` of the bar files at ``location``; zeros if there are none.

    ``COUNT(*)`` and ``MAX(id)`` are answered from Parquet footer statistics
    (aggregate pushdown), so a load does not scan the stored table's ``id``
    column, however large the table is.
    """
    if not exists(spark, location):
        return 0, 0
    with _footer_statistics(spark):
        row = (spark.read.schema(schema).parquet(location)
               .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("max_id")).first())
    return int(row["n"] or 0), int(row["max_id"] or 0)


def copy_into_new_table(spark: SparkSession, bars: DataFrame, name: str, location: str) -> DataFrame:
    """Create table ``name`` at ``location`` holding ``bars`` (stored rows) and return its scan."""
    ensure_bar_table(spark, name, location)
    append_rows(to_table_rows(bars), name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
