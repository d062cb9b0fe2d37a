"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

Values found by pattern are validated first: card numbers by their check
digit, social security numbers by their parts, network addresses by their
octets, dates by the calendar. A keyed
Feistel network then permutes all values of a format among themselves, so a
card number becomes another valid card number, a date another date, and equal
values stay equal in every document. Without the key no pseudonym can be traced
back. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
_PHONE = r"(?<![\w+.])(?:\+\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?![\w-])"
_FOREIGN_PHONE = r"(?<![\w+.])\+\d{1,3}[ .-]\d{1,4}(?:(?:[ .-]\d{2}){4}|(?:[ .-]\d{2,4}){2,3})(?![\w-])"
_SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
_CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])"
_ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
_DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}(?=T\d{2}:)|(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-]))"
_TOKEN = r"""(?<=["'])[0-9a-fA-F]{32,64}(?=["'])"""

#: All formats; the look-ahead skips positions that cannot begin a value.
PATTERN = "(?=[A-Za-z0-9._%+(-])(?:" + "|".join([_EMAIL, _PHONE, _FOREIGN_PHONE, _SOCIAL, _CARD, _ADDRESS, _DATE, _TOKEN]) + ")"

#: Dates from 1900-01-01 on are permuted within this many days (up to 2099-11-14); others stay.
_FIRST_DAY, _DAYS = "1900-01-01", (250, 292)

_ROUNDS = 8


def _quotient(value: Column, divisor: Column) -> Column:
    return F.call_function("div", value, divisor)


def permuted(value: Column, high: Column, low: Column, key: str, label: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``.

    The number is split into two digits of bases ``high`` and ``low``; each
    round adds a keyed hash of one to the other, which can be undone, so
    different numbers never meet.
    """
    value, high, low = value.cast("long"), high.cast("long"), low.cast("long")

    def turn(state: Column, number: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(label), number.cast("string"), state["b"].cast("string"), state["m"].cast("string"))
        hashed = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"), ((state["a"] + hashed % state["m"]) % state["m"]).alias("b"),
                        state["n"].alias("m"), state["m"].alias("n"))

    start = F.struct(_quotient(value, low).alias("a"), (value % low).alias("b"), high.alias("m"), low.alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn, lambda state: state["a"] * state["n"] + state["b"])


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permuted_digits(digits: Column, key: str, label: str) -> Column:
    """A string of 2 to 18 digits permuted among all strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    return F.lpad(permuted(digits, _power(size - half), _power(half), key, label).cast("string"), size, "0")


def check_sum(payload: Column) -> Column:
    """Luhn sum of a card number's digits before the check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(payload, F.length(payload) - place + 1, F.lit(1)).cast("int")
        doubled = digit * (2 - (place + 1) % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)


def _check_digit(payload: Column) -> Column:
    return ((10 - check_sum(payload) % 10) % 10).cast("string")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``digits``."""
    def put(state: Column, place: Column) -> Column:
        character = F.substring(value, place, F.lit(1))
        number = character.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(number, F.substring(digits, state["next"], F.lit(1))).otherwise(character)).alias("text"),
            (state["next"] + F.when(number, 1).otherwise(0)).alias("next"))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, put, lambda state: state["text"])


def _card(value: Column, digits: Column, key: str) -> Column:
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    other = permuted_digits(payload, key, "card")
    valid = F.right(digits, F.lit(1)) == _check_digit(payload)
    return F.when(valid, _in_format(value, F.concat(other, _check_digit(other)))).otherwise(value)


def _phone(value: Column, digits: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+(\d+)", 1)
    national = F.substring(digits, F.length(country) + 1, F.length(digits))
    return _in_format(value, F.concat(country, permuted_digits(national, key, "phone")))


def _social(value: Column, digits: Column, key: str) -> Column:
    """A social security number; areas 000, 666 and from 900 on, group 00 and serial 0000 are never given out."""
    area, group, serial = (F.substring(digits, start, size).cast("long") for start, size in ((1, 3), (4, 2), (6, 4)))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    other = permuted(number, F.lit(898 * 99), F.lit(9999), key, "social")
    place = _quotient(other, F.lit(99 * 9999))
    parts = ((place + F.when(place >= 665, 2).otherwise(1), 3), (_quotient(other, F.lit(9999)) % 99 + 1, 2), (other % 9999 + 1, 4))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.concat_ws("-", *[F.lpad(part.cast("string"), size, "0") for part, size in parts])).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = [F.split_part(value, F.lit("."), F.lit(k + 1)).cast("long") for k in range(4)]
    number = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    other = permuted(number, F.lit(1 << 16), F.lit(1 << 16), key, "address")
    text = F.concat_ws(".", *[F.shiftright(other, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)])
    return F.when(F.greatest(*octets) <= 255, text).otherwise(value)


def _date(value: Column, form: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
    other = permuted(day, F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date")
    moved = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), other.cast("int")), form)
    return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), moved).otherwise(value)


def _month_first_date(value: Column, key: str) -> Column:
    """A date whose day, after the month, is above 12; its pseudonym is one too, so it never meets that of a day-first date."""
    first = F.lit(_FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).cast("date"), first)

    def moved(number: Column) -> Column:
        return permuted(number, F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date")

    def settled(number: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_add(first, number.cast("int"))) > 12, number).otherwise(moved(number))

    other = F.aggregate(F.sequence(F.lit(1), F.lit(40)), moved(day), settled)
    text = F.date_format(F.date_add(first, other.cast("int")), "MM/dd/yyyy")
    return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), text).otherwise(value)


def _date_with_slashes(value: Column, key: str) -> Column:
    """A date read day first, or month first where only that is possible; zeros are padded only where ``value`` has them."""
    padded = F.regexp_replace(value, r"(?<!\d)(\d)/", "0$1/")
    other = F.when(padded.rlike(r"^\d{2}/(1[3-9]|[23]\d)/"), _month_first_date(padded, key)).otherwise(_date(padded, "dd/MM/yyyy", key))
    return (F.when(other == padded, value).when(value == padded, other)
            .otherwise(F.regexp_replace(other, r"(^|/)0", "$1")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail validation stay as they are."""
    digits = F.regexp_replace(value, r"[^0-9]", "")
    name = F.sha2(F.concat(F.lit(f"{key}|name|"), F.lower(value)), 256)
    secret = F.left(F.sha2(F.concat(F.lit(f"{key}|token|"), F.lower(value)), 256), F.length(value))
    return (F.when(value.contains("@"), F.concat(F.lit("user."), F.left(name, F.lit(12)), F.lit("@"), F.split_part(value, F.lit("@"), F.lit(2))))
            .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, "yyyy-MM-dd", key))
            .when(value.contains("/"), _date_with_slashes(value, key))
            .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
            .when(value.rlike(r"^[0-9a-fA-F]{32,64}$"), secret)
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _social(value, digits, key))
            .when(F.length(digits).between(13, 19) & ~value.rlike(r"[+(]"), _card(value, digits, key))
            .otherwise(_phone(value, digits, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym."""
    between = F.split(text, PATTERN, -1)
    values = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    others = F.concat(F.transform(values, lambda value: pseudonym(value, key)), F.array(F.lit("")))
    whole = F.array_join(F.zip_with(between, others, lambda left, right: F.concat(left, right)), "")
    return F.when(text.rlike(PATTERN), whole).otherwise(text)


def pseudonymise_documents(spark: SparkSession, documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced; all other columns and rows stay as they are.

    Covers email addresses, phone, card and social security numbers, network
    addresses, dates (also before a time of day, which stays) and quoted
    hexadecimal tokens. A foreign phone number needs its country code. A date with slashes is read day first, or
    month first where only that is possible. A null or empty text stays as it is, equal
    values get equal pseudonyms in all rows, and text around them does not change.
    """
    return documents.withColumn("text", pseudonymised(F.col("text").cast("string"), key))
