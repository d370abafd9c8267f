"""Record jobs: decode, validate, project, encode and stamp rows of text.

Every function maps a DataFrame to a DataFrame with column expressions only, so the same
function serves a batch table, a file stream and a topic stream.  ``keep`` names input
columns (such as ``partition`` and ``offset`` or ``file_name`` and ``line_no``) carried
through unchanged in front of the decoded fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.fields import (
    ARITY_MARK,
    as_text,
    csv_fields,
    plain_bigint,
    plain_decimal,
    plain_int,
    split_fields,
    utc_date,
    utc_timestamp,
)
from riverbed.functions.json import json_field, json_kind_ok, json_object

# Record layouts, in field order: (column name, type).
CUSTOMER_FIELDS = (
    ("custid", "int"),
    ("firstname", "string"),
    ("lastname", "string"),
    ("age", "int"),
    ("profession", "string"),
)
BOOK_FIELDS = (
    ("title", "string"),
    ("author", "string"),
    ("year_written", "bigint"),
    ("edition", "string"),
    ("price", "double"),
)
TXN_FIELDS = (
    ("txnid", "bigint"),
    ("txndate", "timestamp"),
    ("amount", "decimal(12,2)"),
    ("category", "string"),
    ("product", "string"),
    ("city", "string"),
    ("state", "string"),
    ("payment", "string"),
)


def fields_ddl(fields: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"{n} {t.upper()}" for n, t in fields)


def parse_text_field(text: Column, spark_type: str) -> Column:
    """Strictly convert one CSV field's text to ``spark_type``; bad text gives NULL."""
    t = spark_type.lower()
    if t == "string":
        return text
    if t == "int":
        return plain_int(text)
    if t == "bigint":
        return plain_bigint(text)
    if t.startswith("decimal"):
        precision, scale = (int(x) for x in t[t.index("(") + 1 : t.index(")")].split(","))
        return plain_decimal(text, precision, scale)
    if t == "timestamp":
        return utc_timestamp(text)
    if t == "double":
        return F.when(plain_decimal(text, 38, 18).isNotNull(), text.try_cast("double"))
    raise ValueError(f"unsupported CSV field type {spark_type}")


def _text(df: DataFrame, value: str) -> Column:
    """The named column as text: binary message values become UTF-8 strings."""
    dtype = dict(df.dtypes)[value]
    return as_text(value) if dtype == "binary" else F.col(value)


def decode_csv(
    df: DataFrame,
    fields: Sequence[tuple[str, str]] = CUSTOMER_FIELDS,
    value: str = "value",
    keep: Sequence[str] = (),
    fence: bool = False,
) -> DataFrame:
    """Decode one CSV record per row by position into typed columns; no row is dropped.

    Missing and empty fields are NULL, fields past the last declared one are ignored, and
    a field whose text is not a plain value of its type is NULL.  Quoted fields may hold
    commas.  A NULL or empty record gives all fields NULL.

    Spark pushes a filter on a decoded field below the decode, parsing each row twice.
    With ``fence`` the fields come out of a one-row generator, which filters cannot pass,
    so a later filter (including the NOT NULL filter Spark adds for event-time windows)
    runs on the parsed fields.
    """
    rec = "_rec"
    parsed = df.select(*keep, csv_fields(_text(df, value), len(fields)).alias(rec))
    typed = [parse_text_field(F.col(f"{rec}.f{i}"), t).alias(n) for i, (n, t) in enumerate(fields, start=1)]
    if fence:
        return parsed.select(*keep, F.inline(F.array(F.struct(*typed))))
    return parsed.select(*keep, *typed)


def decode_json(
    df: DataFrame,
    fields: Sequence[tuple[str, str]] = BOOK_FIELDS,
    value: str = "value",
    keep: Sequence[str] = (),
    fence: bool = False,
    objects_only: bool = False,
) -> DataFrame:
    """Decode one JSON object per row, binding fields by name; no row is dropped.

    Key order, white space and unknown keys do not matter.  A missing key, a JSON null or
    a value of the wrong JSON kind gives NULL for that field only (a quoted year is not a
    number; an integer price is a double).  Text that is not one JSON object gives all
    fields NULL; with ``objects_only`` its row is left out.

    With ``fence`` a later filter runs on the parsed object, as in :func:`decode_csv`.
    """
    obj = "_obj"
    parsed = df.select(*keep, json_object(_text(df, value)).alias(obj))
    if fence or objects_only:
        parsed = df.select(*keep, F.explode(F.array(json_object(_text(df, value)))).alias(obj))
    if objects_only:
        parsed = parsed.where(F.col(obj).isNotNull())
    return parsed.select(
        *keep, *(json_field(F.col(obj), n, t).alias(n) for n, t in fields)
    )


def validate_csv(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    required: Sequence[str],
    value: str = "value",
    keep: Sequence[str] = (),
    raw: str | None = "raw",
) -> DataFrame:
    """Split records into ``valid`` and ``malformed`` with a ``status`` column.

    A record is malformed when it is NULL or empty, does not have exactly the declared
    number of fields, has an empty ``required`` field, or has a non-empty field whose
    text is not a plain value of its type.  Valid rows carry the decoded fields; for
    malformed rows they are NULL.  ``raw`` keeps the record text.
    """
    rec = "_rec"
    text = _text(df, value)
    staged = df.select(*keep, text.alias("_raw"), csv_fields(text, len(fields)).alias(rec))
    typed = [parse_text_field(F.col(f"{rec}.f{i}"), t) for i, (_, t) in enumerate(fields, 1)]
    bad = (
        F.col("_raw").isNull()
        | (F.col("_raw") == "")
        | F.col(f"{rec}.{ARITY_MARK}").isNotNull()
    )
    for i, (n, _) in enumerate(fields, start=1):
        src = F.col(f"{rec}.f{i}")
        if n in required:
            bad = bad | src.isNull()
        bad = bad | (src.isNotNull() & typed[i - 1].isNull())
    status = F.when(bad, F.lit("malformed")).otherwise(F.lit("valid"))
    return staged.select(
        *keep,
        status.alias("status"),
        *([F.col("_raw").alias(raw)] if raw else []),
        *(F.when(~bad, typed[i]).alias(n) for i, (n, _) in enumerate(fields)),
    )


def validate_json(
    df: DataFrame,
    fields: Sequence[tuple[str, str]] = BOOK_FIELDS,
    value: str = "value",
    keep: Sequence[str] = (),
    raw: str | None = "raw",
) -> DataFrame:
    """Split JSON messages into ``valid`` and ``malformed`` with a ``status`` column.

    Malformed: NULL, empty, not one JSON object, or a present non-null field of the wrong
    JSON kind.  Missing keys, JSON nulls and unknown keys are allowed.
    """
    obj = "_obj"
    text = _text(df, value)
    staged = df.select(*keep, text.alias("_raw"), json_object(text).alias(obj))
    ok = F.col(obj).isNotNull()
    for n, t in fields:
        ok = ok & json_kind_ok(F.col(obj), n, t)
    bad = ~F.coalesce(ok, F.lit(False))
    return staged.select(
        *keep,
        F.when(bad, F.lit("malformed")).otherwise(F.lit("valid")).alias("status"),
        *([F.col("_raw").alias(raw)] if raw else []),
        *(F.when(~bad, json_field(F.col(obj), n, t)).alias(n) for n, t in fields),
    )


def customer_outcome(df: DataFrame, value: str = "value") -> DataFrame:
    """Label each customer message with the first validation outcome that applies.

    Outcomes, in order: null_value, empty_value, wrong_field_count, bad_custid (empty or
    not a plain 32-bit integer), bad_age (non-empty and not such an integer), valid.
    """
    rec = "_rec"
    text = _text(df, value)
    staged = df.select(text.alias("_raw"), csv_fields(text, 5).alias(rec))
    custid, age = F.col(f"{rec}.f1"), F.col(f"{rec}.f4")
    outcome = (
        F.when(F.col("_raw").isNull(), F.lit("null_value"))
        .when(F.col("_raw") == "", F.lit("empty_value"))
        .when(F.col(f"{rec}.{ARITY_MARK}").isNotNull(), F.lit("wrong_field_count"))
        .when(plain_int(custid).isNull(), F.lit("bad_custid"))
        .when(age.isNotNull() & plain_int(age).isNull(), F.lit("bad_age"))
        .otherwise(F.lit("valid"))
    )
    return staged.select(outcome.alias("outcome"))


def line_fields(
    df: DataFrame,
    picks: Sequence[tuple[str, int]] = (("custid", 1), ("age", 4), ("profession", 5)),
    arity: int = 5,
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep lines with exactly ``arity`` comma-separated fields and emit picked fields as text.

    Quotes are not special and trailing empty fields are removed before counting.  Fields
    are copied exactly as written: no trimming and no type check.
    """
    parts = split_fields(_text(df, value), drop_trailing_empty=True)
    staged = df.select(*keep, parts.alias("_parts"))
    return staged.where(F.size("_parts") == arity).select(
        *keep, *(F.get(F.col("_parts"), i - 1).alias(n) for n, i in picks)
    )


def positional_fields(
    df: DataFrame,
    picks: Sequence[tuple[str, int]] = (("custid", 1), ("fname", 2), ("age", 4)),
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pick fields by position from comma-split text with no arity check (NULL past the end)."""
    parts = split_fields(_text(df, value))
    staged = df.select(*keep, parts.alias("_parts"))
    return staged.select(*keep, *(F.get(F.col("_parts"), i - 1).alias(n) for n, i in picks))


def message_text(df: DataFrame, columns: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Message key and value as UTF-8 text next to the chosen record metadata."""
    return df.select(as_text("key").alias("key"), as_text("value").alias("value"), *columns)


def json_array_messages(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Transcode comma-separated messages into JSON arrays of their fields as strings.

    Fields are split at every comma, empty and trailing ones kept; a NULL value stays
    NULL.  The key is carried as text.
    """
    return df.select(
        _text(df, key).alias("key"),
        F.to_json(split_fields(_text(df, value))).alias("value"),
    )


def json_object_messages(
    df: DataFrame,
    fields: Sequence[tuple[str, str]] = CUSTOMER_FIELDS,
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Decode CSV messages and publish each record as a JSON object (NULL fields left out)."""
    decoded = decode_csv(
        df.select(_text(df, key).alias("key"), F.col(value).alias("_value")),
        fields,
        value="_value",
        keep=("key",),
    )
    return decoded.select(
        "key", F.to_json(F.struct(*(n for n, _ in fields))).alias("value")
    )


def stamp_date(df: DataFrame, run_date: date | str | None = None, name: str = "current_dt") -> DataFrame:
    """Add the processing date: a fixed ``run_date`` for backfills, else today's UTC date."""
    stamp = F.lit(run_date).cast("date") if run_date is not None else utc_date(F.current_timestamp())
    return df.withColumn(name, stamp)


def tag_batch(df: DataFrame, batch_id: int, name: str = "batch") -> DataFrame:
    """Tag the rows of one micro-batch with its id as a BIGINT column."""
    return df.withColumn(name, F.lit(batch_id).cast("bigint"))


def book_outcome(df: DataFrame, value: str = "value", fields: Sequence[tuple[str, str]] = BOOK_FIELDS) -> DataFrame:
    """Label each JSON message with the first validation outcome that applies.

    Outcomes, in order: null_value, empty_value, not_json_object, wrong_field_kind (a
    present, non-null field of the wrong JSON kind), valid.
    """
    text = _text(df, value)
    staged = df.select(text.alias("_raw"), json_object(text).alias("_obj"))
    kinds_ok = F.lit(True)
    for n, t in fields:
        kinds_ok = kinds_ok & json_kind_ok(F.col("_obj"), n, t)
    outcome = (
        F.when(F.col("_raw").isNull(), F.lit("null_value"))
        .when(F.col("_raw") == "", F.lit("empty_value"))
        .when(F.col("_obj").isNull(), F.lit("not_json_object"))
        .when(~kinds_ok, F.lit("wrong_field_kind"))
        .otherwise(F.lit("valid"))
    )
    return staged.select(outcome.alias("outcome"))


def normalized_text(col: Column | str) -> Column:
    """Text trimmed and lower-cased, for grouping values written in several spellings."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
