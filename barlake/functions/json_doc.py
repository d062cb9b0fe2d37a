"""Column expressions that read price-service answers.

A good answer is ``{"meta": ..., "data": [{"ticker", "date", "data": {"open",
"high", "low", "close", "volume", "is_extended_hours"}}, ...]}``. Bodies are
parsed once into Spark's VARIANT type, which keeps a missing key (SQL NULL)
apart from an explicit JSON null (a variant null) and rejects text that is not
one standard JSON value (NaN, Infinity, repeated keys, truncation).

Everything here is a ``Column`` so it stays in the JVM and inside whole-stage
code generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Record fields in the order their problems are reported.
RECORD_TOP_FIELDS = ["ticker", "date", "data"]
#: Fields of a record's nested ``data`` object, in reporting order.
RECORD_DATA_FIELDS = ["open", "high", "low", "close", "volume", "is_extended_hours"]
#: The numeric fields among them (``is_extended_hours`` is boolean or null).
RECORD_NUMBER_FIELDS = ["open", "high", "low", "close", "volume"]

_TOP_STRUCT = "struct<ticker: variant, date: variant, data: variant>"
_DATA_STRUCT = "struct<" + ", ".join(f"{name}: variant" for name in RECORD_DATA_FIELDS) + ">"

#: Variant type names (``schema_of_variant``) that a JSON number can take, besides ``DECIMAL(p,s)``.
_NUMBER_TYPES = ["DOUBLE", "BIGINT", "INT", "SMALLINT", "TINYINT", "FLOAT"]

#: A bar time: YYYY-MM-DD, 'T' or one space, HH:MM:SS, optional fraction,
#: optional Z or +-HH:MM. There is no year 0000.
DATE_TEXT_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

#: An answer read straight into typed records.
_TYPED_ANSWER = (
    "data array<struct<ticker: string, date: string, data: struct<"
    + ", ".join(f"{name}: double" for name in RECORD_NUMBER_FIELDS) + ", is_extended_hours: variant>>>"
)

#: Stands behind a body while it is parsed; no body can know it.
_END_MARKER = uuid.uuid4().hex


def parse_body(body: Column) -> Column:
    """The body parsed into a VARIANT, or NULL when it is not exactly one JSON value.

    The parser ignores text after a complete value. The body is therefore read
    as the first element of an array that ends with a marker, and counts only
    if the marker comes right after it. The result is that array: taking the
    value out would copy it (see :func:`document`).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARKER}"]')))
    return _with(wrapped, lambda whole: F.when(F.try_variant_get(whole, "$[1]", "string") == _END_MARKER, whole))


def document(parsed: Column) -> Column:
    """The value of a body read by :func:`parse_body`."""
    return F.try_variant_get(parsed, "$[0]", "variant")


def _has_key(parsed: Column, name: str) -> Column:
    """Whether the top object has the key ``name``, whatever its value."""
    return F.try_variant_get(parsed, f"$[0].{name}", "variant").isNotNull()


def data_array(parsed: Column) -> Column:
    """The ``data`` member as ``array<variant>``; NULL when absent, null or not an array."""
    return F.try_variant_get(parsed, "$[0].data", "array<variant>")


def data_size(parsed: Column) -> Column:
    """The number of elements of the ``data`` member; NULL when absent, null or not an array.

    Reading the elements as booleans, which they are not, copies none of them.
    """
    flags = F.try_variant_get(parsed, "$[0].data", "array<boolean>")
    return F.when(flags.isNotNull(), F.size(flags))


def data_element(parsed: Column, pos: Column) -> Column:
    """The element of the ``data`` member at the 0-based place ``pos``."""
    return F.try_variant_get(parsed, F.concat(F.lit("$[0].data["), pos.cast("string"), F.lit("]")), "variant")


def typed_answer(body: Column) -> Column:
    """The body of a passing answer with its records typed in one step; see :func:`quick_bar`."""
    return F.from_json(body, _TYPED_ANSWER)


def typed_records(typed: Column, elements: Column) -> Column:
    """The records of a :func:`typed_answer` whose ``data`` has so many ``elements``, each at its place; else as many nulls.

    A value that does not fit leaves its own field null, so the other records of the answer can still be used.
    An element that is no object ends the typed reading of the whole array.
    """
    return F.when(F.size(typed["data"]) == elements, typed["data"]).otherwise(F.array_repeat(F.get(typed["data"], F.lit(-1)), elements))


def response_reason(body: Column, parsed: Column, elements: Column) -> Column:
    """Why an answer fails, or NULL when it passes.

    The first matching reason wins: ``transport_error`` (no body),
    ``malformed_json``, ``api_error`` (the top object has the key ``error``,
    whatever its value and even beside valid data) and ``bad_envelope`` (not an
    object, no ``meta`` or ``data``, or ``data`` not an array). The HTTP status
    is never consulted.
    """
    return (
        F.when(body.isNull(), F.lit("transport_error"))
        .when(parsed.isNull(), F.lit("malformed_json"))
        .when(_has_key(parsed, "error"), F.lit("api_error"))
        .when(~_has_key(parsed, "meta") | elements.isNull(), F.lit("bad_envelope"))
    )


def api_error_code(parsed: Column) -> Column:
    """``error.code`` of an API error, as text."""
    return F.try_variant_get(parsed, "$[0].error.code", "string")


def api_error_message(parsed: Column) -> Column:
    """``error.message`` of an API error, as text."""
    return F.try_variant_get(parsed, "$[0].error.message", "string")


def record_parts(element: Column) -> tuple[Column, Column]:
    """Split one ``data`` element into its top fields and its nested ``data`` fields.

    Returns two struct columns of variants. The first is NULL when the element
    is not an object; the second is NULL when the nested ``data`` is not an
    object. Inside them a SQL NULL field means the key is missing and a variant
    null means an explicit JSON null.
    """
    top = record_top(element)
    return top, record_fields(top)


def record_top(element: Column) -> Column:
    """The element's ``ticker``, ``date`` and ``data`` as variants; NULL for a non-object."""
    return F.try_variant_get(element, "$", _TOP_STRUCT)


def record_fields(top: Column) -> Column:
    """The nested ``data`` object's fields as variants; NULL when it is not an object."""
    return F.try_variant_get(top["data"], "$", _DATA_STRUCT)


def _vtype(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number_type(name: Column) -> Column:
    return name.startswith("DECIMAL(") | name.isin(_NUMBER_TYPES)


def _is_number(value: Column) -> Column:
    return _is_number_type(_vtype(value))


def _is_string(value: Column) -> Column:
    return _vtype(value) == F.lit("STRING")


def _is_json_null(value: Column) -> Column:
    return value.isNotNull() & F.is_variant_null(value)


def _first(cases: list[tuple[str, Column]]) -> Column:
    """The name of the first case whose condition holds, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in cases])


def _string_value(value: Column) -> Column:
    return F.when(_is_string(value), F.try_variant_get(value, "$", "string"))


def _number_value(value: Column) -> Column:
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double"))


def _bool_value(value: Column) -> Column:
    return F.when(_vtype(value) == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean"))


def is_bar_time_text(text: Column) -> Column:
    """Whether ``text`` is a real date and time in the accepted layout."""
    return bar_time(text).isNotNull()


def bar_time(text: Column) -> Column:
    """The wall clock of a real date and time in the accepted layout, else NULL."""
    return F.when(text.rlike(DATE_TEXT_PATTERN), wall_clock(text))


def wall_clock(text: Column) -> Column:
    """Read a bar time as wall clock: a trailing Z or +-HH:MM is dropped, not applied.

    The cast drops both, but looks up the zone first; without the usual Z it has none to look up.
    """
    return F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")


def record_kinds(top: Column, data: Column) -> Column:
    """The JSON type of every record field, computed once per record.

    A struct with one ``schema_of_variant`` type name per field (``STRING``,
    ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` for a JSON
    null, ``OBJECT``, ...; NULL when the key is missing), plus ``not_object``
    (the element itself is not an object) and ``date_ok`` (the date is a real
    date and time in the accepted layout).
    """
    date_text = F.when(_is_string(top["date"]), F.try_variant_get(top["date"], "$", "string"))
    return F.struct(
        top.isNull().alias("not_object"),
        _vtype(top["ticker"]).alias("ticker"),
        _vtype(top["date"]).alias("date"),
        F.when(data.isNotNull(), F.lit("OBJECT")).otherwise(_vtype(top["data"])).alias("data"),
        *[_vtype(data[name]).alias(name) for name in RECORD_DATA_FIELDS],
        F.coalesce(is_bar_time_text(date_text), F.lit(False)).alias("date_ok"),
    )


def record_check(kinds: Column) -> Column:
    """``struct(reason, field)`` for a bad record, NULL for a good one, from :func:`record_kinds`.

    Rules, first failing rule wins: ``missing_field`` (a key is absent),
    ``null_value`` (ticker, date, data, a price or volume is JSON null) and
    ``bad_type`` (wrong JSON type, or a date that is not a real date and time).
    ``field`` is the first offender in the order ticker, date, data, open,
    high, low, close, volume, is_extended_hours; a non-object element is
    ``bad_type`` with no field. Extra keys, high below low, zero volume and a
    null ``is_extended_hours`` pass.

    Nearly all records are good, so that is tested first. The rules that name a
    fault stay in a lambda: inline, they make the generated code too long to be compiled.
    """
    good = (kinds["ticker"] == F.lit("STRING")) & kinds["date_ok"] & (kinds["data"] == F.lit("OBJECT"))
    for name in RECORD_NUMBER_FIELDS:
        good = good & _is_number_type(kinds[name])
    good = good & kinds["is_extended_hours"].isin("BOOLEAN", "VOID")
    return F.when(~F.coalesce(good, F.lit(False)), F.transform(F.array(kinds), _record_fault)[0])


def _record_fault(kinds: Column) -> Column:
    """The first rule of :func:`record_check` that a record breaks, NULL for a good one."""
    data_is_object = kinds["data"] == F.lit("OBJECT")
    missing = _first(
        [(name, kinds[name].isNull()) for name in RECORD_TOP_FIELDS]
        + [(name, data_is_object & kinds[name].isNull()) for name in RECORD_DATA_FIELDS]
    )
    nulls = _first(
        [(name, kinds[name] == F.lit("VOID")) for name in RECORD_TOP_FIELDS]
        + [(name, data_is_object & (kinds[name] == F.lit("VOID"))) for name in RECORD_NUMBER_FIELDS]
    )
    bad_types = _first(
        [
            ("ticker", kinds["ticker"] != F.lit("STRING")),
            ("date", ~kinds["date_ok"]),
            ("data", ~data_is_object),
        ]
        + [(name, ~_is_number_type(kinds[name])) for name in RECORD_NUMBER_FIELDS]
        + [("is_extended_hours", ~kinds["is_extended_hours"].isin("BOOLEAN", "VOID"))]
    )
    return (
        F.when(kinds["not_object"], F.struct(F.lit("bad_type").alias("reason"),
                                             F.lit(None).cast("string").alias("field")))
        .when(missing.isNotNull(), F.struct(F.lit("missing_field").alias("reason"), missing.alias("field")))
        .when(nulls.isNotNull(), F.struct(F.lit("null_value").alias("reason"), nulls.alias("field")))
        .when(bad_types.isNotNull(), F.struct(F.lit("bad_type").alias("reason"), bad_types.alias("field")))
    )


def record_values(top: Column, data: Column, kinds: Column) -> list[Column]:
    """The lifted record fields, typed but not validated.

    ``ticker`` and ``date`` are the JSON string values, prices and volume the
    JSON number values as doubles, ``ext_hours`` the JSON boolean; any other
    JSON type, a missing key or a JSON null gives NULL.
    """
    def text(name):
        return F.when(kinds[name] == F.lit("STRING"), F.try_variant_get(top[name], "$", "string")).alias(name)

    def number(name):
        return F.when(_is_number_type(kinds[name]), F.try_variant_get(data[name], "$", "double")).alias(name)

    flag = F.when(kinds["is_extended_hours"] == F.lit("BOOLEAN"),
                  F.try_variant_get(data["is_extended_hours"], "$", "boolean"))
    return [text("ticker"), text("date"), *[number(n) for n in RECORD_NUMBER_FIELDS], flag.alias("ext_hours")]


def quick_bar(typed: Column, time: Column | None = None) -> Column:
    """The bar of a record of :func:`typed_answer`, or NULL unless the record is certainly valid.

    ``time`` is the :func:`bar_time` of its date, if already known.

    Typed reading takes some other JSON types for text: numbers, booleans,
    objects and arrays. None of them can look like a bar time or start with a
    capital letter. It also keeps the sign of a zero, which a full check drops.
    Records left out here are not necessarily bad; :func:`checked_bar` decides.
    """
    time = bar_time(typed["date"]) if time is None else time
    values, flag = typed["data"], typed["data"]["is_extended_hours"]
    good = (typed["ticker"] >= "A") & (typed["ticker"] < "[") & time.isNotNull()
    for name in RECORD_NUMBER_FIELDS:
        number = values[name]
        good = good & (F.abs(number) < float("inf")) & ((number != 0) | (number.cast("string") == "0.0"))
    good = good & _vtype(flag).isin("BOOLEAN", "VOID")
    return F.when(good, F.struct(
        typed["ticker"].alias("ticker"), time.alias("timestamp"),
        *[values[name].alias(name) for name in RECORD_NUMBER_FIELDS],
        F.try_variant_get(flag, "$", "boolean").alias("ext_hours"),
    ))


def checked_bar(element: Column) -> Column:
    """One ``data`` element as ``struct(check, ticker, timestamp, ..., ext_hours)``.

    ``check`` is that of :func:`record_check`; the values count only where it is NULL.
    """
    def bar(top, data, kinds):
        ticker, date, *values = record_values(top, data, kinds)
        return F.struct(record_check(kinds).alias("check"), ticker, wall_clock(date).alias("timestamp"), *values)

    return _with(record_top(element), lambda top: _with(record_fields(top), lambda data: _with(
        record_kinds(top, data), lambda kinds: bar(top, data, kinds))))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]
