"""Strict field parsers built from Spark SQL expressions.

Spark's own casts are lenient: ``CAST(' 45' AS INT)`` trims spaces and ``from_csv`` with
its default escape keeps doubled quotes.  Records in landing files and topics are dirty, so
every parser here states its accepted text with a regular expression first and only then
casts.  All of them stay inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that make from_csv read one RFC 4180 record: fields split at commas, a field
# may be wrapped in double quotes, and a doubled quote inside quotes is one quote.
CSV_QUOTING = {"sep": ",", "quote": '"', "escape": '"'}

# Name of the struct field that from_csv fills with the raw text when the record does not
# have exactly the declared number of fields.
ARITY_MARK = "_arity_mismatch"

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SPACE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def as_text(col: Column | str) -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL and empty bytes give ''."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


# from_csv fails on records of more fields than this.
MAX_FIELDS = 20_000

# One field as from_csv reads it: quotes count only at its start, and text after the closing quote
# belongs to the field.  Every repetition is possessive, so that long records need no deep stack.
ONE_FIELD = '(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'


def _without_surplus(value: Column, n: int) -> Column:
    """A record of very many fields cut after the one past the n-th; others as they are."""
    commas = F.length(value) - F.length(F.replace(value, F.lit(",")))
    # Commas inside quotes separate nothing; only records with many commas are looked at closely.
    too_many = (commas >= MAX_FIELDS) & value.rlike(f"^(?:{ONE_FIELD},){{{MAX_FIELDS}}}+")
    return F.when(too_many, F.regexp_extract(value, f"^(?:{ONE_FIELD},){{{n}}}{ONE_FIELD}", 0)).otherwise(value)


def csv_fields(value: Column | str, n: int, prefix: str = "f") -> Column:
    """Parse one CSV record into a struct of ``n`` string fields ``f1..fn``.

    Missing fields and empty fields are NULL, fields past the n-th are dropped, and the
    struct's ``_arity_mismatch`` field holds the raw record when it did not have exactly
    ``n`` fields.  An empty or NULL record gives all fields NULL and no mismatch mark.
    """
    ddl = ", ".join(f"{prefix}{i} STRING" for i in range(1, n + 1)) + f", {ARITY_MARK} STRING"
    options = dict(CSV_QUOTING, columnNameOfCorruptRecord=ARITY_MARK)
    value = F.col(value) if isinstance(value, str) else value
    return F.from_csv(_without_surplus(value, n), ddl, options)


def split_fields(value: Column | str, drop_trailing_empty: bool = False) -> Column:
    """Split text at every comma, quotes not special.

    Empty fields are kept.  With ``drop_trailing_empty`` the run of empty fields at the
    end is removed first, so ``'2,Bo,Lee,41,'`` has four fields and
    ``'7,Gi,Yo,23,Nurse,,'`` has five.
    """
    value = F.col(value) if isinstance(value, str) else value
    if drop_trailing_empty:
        value = F.regexp_replace(value, ",+$", "")
    return F.split(value, ",", -1)


def plain_int(text: Column) -> Column:
    """A plain, optionally signed decimal integer fitting 32 bits, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def plain_bigint(text: Column) -> Column:
    """A plain, optionally signed decimal integer fitting 64 bits, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("bigint"))


def plain_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """An optionally signed plain decimal (no separators), rounded half-up, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def utc_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' read as UTC, else NULL.

    The zone is part of the parsed text, so the result does not depend on the session
    time zone.
    """
    spaced = F.when(text.rlike(SPACE_TIME_TEXT), text).when(
        text.rlike(ISO_TIME_TEXT), F.regexp_replace(F.substring(text, 1, 19), "T", " ")
    )
    return F.try_to_timestamp(F.concat(spaced, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
