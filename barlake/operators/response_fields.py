"""Every field and value type that answers ever held.

The service's format is undocumented, so answers are walked without a schema:
level by level, each object or array gives way to its members. A few levels
are chained in one pass over the bodies; only containers nested deeper
than that are written down and walked in another pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import json_doc as J
from barlake.operators.responses import parse_responses, pin
from barlake.sources.files import kept

#: Levels of nesting walked in one pass. A regular answer has five.
LEVELS = 6

_INSIDE = """
SELECT w.response_id, w.log_row, w.fetched_at, w.path AS parent, w.type AS parent_type, v.pos, v.key, v.value
FROM {walked} w, LATERAL variant_explode_outer(w.inside) v
WHERE w.inside IS NULL OR v.pos IS NOT NULL
"""

_IDS = ["response_id", "log_row", "fetched_at"]


def json_type(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``.

    The schema of a container is that of everything inside it, so containers
    are told by a cast that looks at none of their values.
    """
    name = F.schema_of_variant(value)
    return (F.when(F.try_variant_get(value, "$", "struct<>").isNotNull(), "object")
            .when(F.try_variant_get(value, "$", "array<boolean>").isNotNull(), "array").when(name == "STRING", "string")
            .when(name == "BOOLEAN", "boolean").when(name == "VOID", "null").otherwise("number"))


def _typed(rows: DataFrame) -> DataFrame:
    """Rows of ``path``, ``type`` and ``value``; only containers keep their value, which is still to be opened."""
    return rows.withColumn("value", F.when(F.col("type").isin("object", "array"), F.col("value")))


def _opened(rows: DataFrame) -> DataFrame:
    """Each container replaced by itself, now without a value, and by its members."""
    turns = F.when(F.col("value").isNotNull(), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    turned = rows.withColumn("open", F.explode(turns)).withColumn("inside", F.when(F.col("open"), F.col("value")))
    members = rows.sparkSession.sql(_INSIDE, walked=turned)
    path = (F.when(F.col("pos").isNull(), F.col("parent")).when(F.col("key").isNull(), F.concat("parent", F.lit("[]")))
            .otherwise(F.concat("parent", F.lit("."), "key")))
    kind = F.when(F.col("pos").isNull(), F.col("parent_type")).otherwise(json_type(F.col("value")))
    return _typed(members.select(*_IDS, path.alias("path"), kind.alias("type"), "value"))


def _counted(rows: DataFrame) -> DataFrame:
    """Closed values counted by answer, path and type; copies of a log row count once.

    Counts are first taken by log row, which merges them next to the scan.
    """
    by_row = rows.where("value is null").groupBy(*_IDS, "path", "type").agg(F.count(F.lit(1)).alias("n"))
    return by_row.groupBy("response_id", "path", "type").agg(F.max("n").alias("n"), F.min("fetched_at").alias("fetched_at"))


def response_fields(log: DataFrame) -> DataFrame:
    """Paths and types in all readable answers: occurrences, answers holding them, first and last fetch.

    ``$`` is the whole document; members add ``.key`` and elements ``[]``.
    Error answers and bad envelopes count too; bodies that are missing or are
    not exactly one JSON value do not.
    """
    answers = parse_responses(log).where("parsed is not null")
    documents = pin(answers, ["response_id", "fetched_at"], value=J.document(F.col("parsed"))).select(
        "response_id", F.monotonically_increasing_id().alias("log_row"), "fetched_at", F.lit("$").alias("path"),
        json_type(F.col("value")).alias("type"), "value")
    rows, counts = _typed(documents), None
    while True:
        for _ in range(LEVELS):
            rows = _opened(rows)
        counts = _counted(rows) if counts is None else counts.unionByName(_counted(rows))
        deeper = kept(log.sparkSession, rows.where("value is not null"), "nested")
        if deeper.isEmpty():
            break
        rows = deeper
    return counts.groupBy("path", "type").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("responses"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
