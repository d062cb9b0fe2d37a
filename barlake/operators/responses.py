"""From logged answers to typed bar records.

The log may hold the same row more than once (rows equal in ``response_id``
are identical copies). Instead of shuffling whole bodies to drop copies up
front, every step below either keys its output by ``(response_id, pos)`` and
drops copies on that narrow projection, or aggregates in a way copies cannot
change (first arrival, counts of distinct ids). Parsing and exploding happen
map-side, next to the scan.

Arrival order of records is ``fetched_at``, then ``response_id``, then the
position in ``data``; it is carried as the sortable struct column ``arrival``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import json_doc as J
from barlake.schema import BAR_KEY, BAR_VALUES

#: Logged request parameters carried next to each record.
REQUEST_PARAMS = ["symbols", "interval", "date_from", "date_to"]


def pin(frame: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Select ``keep`` plus ``columns``, computing each new column exactly once per row.

    Catalyst inlines a projected expression into every later reference and
    pushes filters below it, so an expensive value (a parsed body, a struct
    cast of a record) used by many checks would be recomputed for each one.
    A one-row ``inline(array(struct(...)))`` generator makes the values
    generator outputs, which later operators reference but cannot inline.
    It stays inside whole-stage code generation.
    """
    row = F.inline(F.array(F.struct(*[col.alias(name) for name, col in columns.items()])))
    return frame.select(*keep, row)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the ``parsed`` body, ``data`` (``array<variant>``), its number of ``elements`` and the failure ``reason``.

    ``reason`` is NULL for an answer that passes. ``code`` and ``detail``
    describe failures: the transport error text, or the API error's code and
    message. Bodies are parsed where they are read; none is shuffled. ``data``
    copies every element, so it is only made where it is asked for.
    """
    parsed = pin(responses, responses.columns, parsed=J.parse_body(F.col("body")))
    parsed = pin(parsed, parsed.columns, elements=J.data_size(F.col("parsed")))
    parsed = parsed.withColumn("reason", J.response_reason(F.col("body"), F.col("parsed"), F.col("elements")))
    return parsed.select(
        "*",
        J.data_array(F.col("parsed")).alias("data"),
        F.when(F.col("reason") == "api_error", J.api_error_code(F.col("parsed"))).alias("code"),
        F.when(F.col("reason") == "transport_error", F.col("transport_error"))
        .when(F.col("reason") == "api_error", J.api_error_message(F.col("parsed")))
        .alias("detail"),
    )


def response_errors(responses: DataFrame) -> DataFrame:
    """One row per distinct failing ``response_id``: run, reason, code and detail.

    Reasons, first match wins: ``transport_error``, ``malformed_json``,
    ``api_error`` and ``bad_envelope``.
    """
    failed = parse_responses(responses).where(F.col("reason").isNotNull())
    return failed.select("response_id", "run_id", "reason", "code", "detail").dropDuplicates(["response_id"])


def response_status(responses: DataFrame) -> Column:
    """``'ok'`` or ``'error'`` for rows of :func:`parse_responses`."""
    return F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("error"))


def exploded_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``data`` element of every passing answer, copies included.

    Columns: ``keep`` (default: the response's ids, time and request
    parameters), ``pos`` and the element split into ``top`` and ``fields``
    (see :func:`barlake.functions.json_doc.record_parts`) and their JSON
    ``kinds`` (see :func:`barlake.functions.json_doc.record_kinds`).
    """
    keep = keep or ["response_id", "run_id", "request_seq", "fetched_at", *REQUEST_PARAMS]
    exploded = parsed.where(F.col("reason").isNull()).select(
        *keep, F.posexplode("data").alias("pos", "element")
    )
    exploded = pin(exploded, [*keep, "pos"], top=J.record_top(F.col("element")))
    exploded = pin(exploded, [*keep, "pos", "top"], fields=J.record_fields(F.col("top")))
    return pin(exploded, [*keep, "pos", "top", "fields"], kinds=J.record_kinds(F.col("top"), F.col("fields")))


def checked_bars(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ``data`` element of each passing answer, checked and typed as a stored bar; copies kept.

    Other answers, and those with an empty ``data``, have one row with a null
    ``pos``. ``bad_reason`` and ``bad_field`` describe a bad record; the bar
    columns hold the values of a valid one: ``timestamp`` is the date text read
    as wall clock (any Z or offset dropped, fraction kept to the microsecond),
    and a null ``ext_hours`` stays null.

    Nearly all records are regular, and typed reading is several times faster
    than looking at each field's JSON type. Only the others are looked at in full.
    """
    passing = F.col("reason").isNull()
    read = pin(parsed, [*keep, "parsed", "elements"], typed=F.when(passing, J.typed_answer(F.col("body"))))
    records = F.when(passing, J.typed_records(F.col("typed"), F.col("elements")))
    rows = read.select(*keep, "parsed", F.posexplode_outer(records).alias("pos", "record"))
    rows = pin(rows, [*keep, "parsed", "pos", "record"], time=J.bar_time(F.col("record.date")))
    rows = pin(rows, [*keep, "parsed", "pos"], quick=J.quick_bar(F.col("record"), F.col("time")))
    unsure = F.col("pos").isNotNull() & F.col("quick").isNull()
    rows = pin(rows, [*keep, "pos", "quick"], element=F.when(unsure, J.data_element(F.col("parsed"), F.col("pos"))))
    rows = rows.select(*keep, "pos", "quick", F.when(F.col("element").isNotNull(), J.checked_bar(F.col("element"))).alias("full"))
    good = F.col("full.check").isNull()
    return rows.select(
        *keep, "pos", F.col("full.check.reason").alias("bad_reason"), F.col("full.check.field").alias("bad_field"),
        *[F.coalesce(f"quick.{c}", F.when(good, F.col(f"full.{c}"))).alias(c) for c in [*BAR_KEY, *BAR_VALUES]],
    )


def _values(records: DataFrame, extra: list[str]) -> DataFrame:
    return records.select(*extra, *J.record_values(F.col("top"), F.col("fields"), F.col("kinds")))


def flatten_bars(responses: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every well-formed answer, fields lifted, not validated."""
    records = exploded_records(parse_responses(responses), ["response_id"])
    return _values(records, ["response_id", "pos"]).dropDuplicates(["response_id", "pos"])


def invalid_bars(responses: DataFrame) -> DataFrame:
    """One row per bad record: ``response_id``, ``pos``, ``reason``, ``field``."""
    bad = staged_answers(responses, ("response_id",)).where(F.col("bad_reason").isNotNull())
    return bad.select("response_id", "pos", F.col("bad_reason").alias("reason"),
                      F.col("bad_field").alias("field")).dropDuplicates(["response_id", "pos"])


def valid_bars(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Valid records typed as stored bars, with ``keep`` and their place ``pos``; copies kept."""
    staged = staged_answers(responses, tuple(keep))
    return staged.where(F.col("pos").isNotNull() & F.col("bad_reason").isNull()).select(*keep, "pos", *BAR_KEY, *BAR_VALUES)


def conform_bars(responses: DataFrame) -> DataFrame:
    """Valid flattened records cast to the stored types, one row per ``(response_id, pos)``."""
    return valid_bars(responses, ["response_id"]).dropDuplicates(["response_id", "pos"])


def candidate_bars(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid records ready to load, with their sortable ``arrival`` order; copies kept.

    Copies of a log row yield identical candidates (same ``arrival``), so
    first-arrival deduplication absorbs them.
    """
    keep = keep or []
    base = ["response_id", "fetched_at", *[c for c in keep if c not in ("response_id", "fetched_at")]]
    return valid_bars(responses, base).withColumn("arrival", F.struct("fetched_at", "response_id", "pos"))


#: Reasons to reject a record, each with a count column in :func:`response_summary`.
RECORD_REASONS = ["missing_field", "null_value", "bad_type"]


def response_summary(responses: DataFrame) -> DataFrame:
    """:func:`summary_from` of an answer log, from one parse of each body."""
    return summary_from(staged_answers(responses))


def summary_from(staged: DataFrame) -> DataFrame:
    """One row per distinct ``response_id`` of :func:`staged_answers` rows: outcome and record counts.

    Columns: ``response_id``, ``run_id``, ``request_seq``, ``fetched_at``,
    ``reason`` (NULL when it passes), ``code``, ``detail``, ``records``
    (elements of ``data``, 0 for failures), ``bad_records`` and one count per
    record reject reason. Counts are merged map-side, and only the positions
    of an answer's bad records are gathered, so copies count once.
    """
    same = ["run_id", "request_seq", "fetched_at", "reason", "code", "detail"]
    merged = staged.groupBy("response_id").agg(
        F.first(F.struct(*same)).alias("answer"),
        F.coalesce(F.max("pos") + 1, F.lit(0)).alias("records"),
        *[F.size(F.collect_set(F.when(F.col("bad_reason") == r, F.col("pos")))).cast("long").alias(r)
          for r in RECORD_REASONS],
    )
    return merged.select("response_id", "answer.*", "records",
                         sum((F.col(r) for r in RECORD_REASONS), F.lit(0)).cast("long").alias("bad_records"), *RECORD_REASONS)


def staged_answers(responses: DataFrame, ids: tuple[str, ...] = ("response_id", "run_id", "request_seq", "fetched_at")) -> DataFrame:
    """Everything a load needs from the answers, from one parse, in narrow typed rows.

    One row per ``data`` element of each passing answer, and one row with a
    null ``pos`` for each failing answer or answer with an empty ``data``.
    ``reason``/``code``/``detail`` describe a failing answer; ``bad_reason``
    and ``bad_field`` a bad record; the bar columns are the typed values of a
    valid record. Copies of log rows are kept (they stage identical rows).
    ``ids`` names the columns that tell answers apart and order them.
    """
    return checked_bars(parse_responses(responses), [*ids, "reason", "code", "detail"])
