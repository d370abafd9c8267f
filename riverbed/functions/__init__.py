"""Column-level building blocks: field splitting, strict number and time parsing, JSON typing."""

from riverbed.functions.fields import (
    CSV_QUOTING,
    as_text,
    csv_fields,
    plain_bigint,
    plain_decimal,
    plain_int,
    split_fields,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "CSV_QUOTING",
    "as_text",
    "csv_fields",
    "plain_bigint",
    "plain_decimal",
    "plain_int",
    "split_fields",
    "utc_date",
    "utc_timestamp",
]
