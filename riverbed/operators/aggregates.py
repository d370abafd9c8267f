"""Grouped and global summaries.

All measures here are algebraic (count, sum, min, max), so Spark computes them with a
partial aggregate before the shuffle: a hot key such as one customer that sends a tenth of
all records is reduced to one row per input partition before it reaches a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own and repeated rows each count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def number_stats(df: DataFrame, column: str) -> DataFrame:
    """One row with count, total, max_value, min_value and mean of a numeric column.

    NULLs are ignored.  On input with no value the count is 0 and the rest NULL.
    """
    c = F.col(column)
    return df.agg(
        F.count(c).alias("count"),
        F.sum(c).cast("double").alias("total"),
        F.max(c).alias("max_value"),
        F.min(c).alias("min_value"),
        F.avg(c).cast("double").alias("mean"),
    )


def shift_keep_odd(df: DataFrame, column: str, shift: int = 5, keep: Sequence[str] = (), name: str = "value") -> DataFrame:
    """Add ``shift`` to a numeric column as BIGINT and keep rows whose result is odd.

    NULLs give no row; negative odd results are kept (the remainder is tested against 0).
    """
    shifted = F.col(column).cast("bigint") + F.lit(shift)
    return df.select(*keep, shifted.alias(name)).where((F.col(name) % 2) != 0)


def age_stats_by(df: DataFrame, key: str = "profession", age: str = "age") -> DataFrame:
    """Per key: records, ages present, and min, max and mean of the present ages."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(age).alias("ages"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.avg(age).cast("double").alias("mean_age"),
    )


def totals_by(df: DataFrame, keys: Sequence[str | Column], amount: str = "amount") -> DataFrame:
    """Per group: number of rows and sum of the non-NULL amounts (NULL when none)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(amount).alias("amount_total"),
    )


def amount_stats_by(df: DataFrame, key: str = "category", amount: str = "amount") -> DataFrame:
    """Per key: rows, amounts present, their total, min, max and mean."""
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(amount).alias("amounts"),
        F.sum(amount).alias("amount_total"),
        F.min(amount).alias("amount_min"),
        F.max(amount).alias("amount_max"),
    )
    return out.withColumn(
        "amount_mean", F.col("amount_total").cast("double") / F.col("amounts")
    )


def windowed(time_column: str, duration: str) -> Column:
    """Fixed event-time window of ``duration`` aligned to the epoch in UTC (streaming)."""
    return F.window(time_column, duration)


UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(duration: str | int) -> int:
    """Seconds in ``'10 minutes'``, ``'1 day'`` or a plain number of seconds."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    return int(amount) * UNIT_SECONDS[unit.lower().rstrip("s")]


def time_bucket(time_column: str, duration: str | int) -> tuple[Column, Column]:
    """Start and end of the fixed window holding each time, aligned to the epoch in UTC.

    Plain arithmetic on epoch microseconds: unlike ``F.window`` it adds no NULL filter of
    its own, which Spark would push below (and repeat) the decode of the time.
    """
    width = duration_seconds(duration) * 1_000_000
    start = F.floor(F.unix_micros(F.col(time_column)) / F.lit(width)) * F.lit(width)
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(width))


def windowed_totals(
    df: DataFrame,
    time_column: str = "txndate",
    duration: str | int = "10 minutes",
    keys: Sequence[str] = ("city", "state"),
    amount: str = "amount",
) -> DataFrame:
    """Totals per fixed event-time window and key; rows without a time are left out.

    Rows without a time fall in a NULL window that is dropped after the aggregate, which
    keeps the filter from being pushed below (and repeating) the decode of the time.
    """
    start, end = time_bucket(time_column, duration)
    grouped = df.groupBy(start.alias("window_start"), end.alias("window_end"), *keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(amount).alias("amount_total"),
        F.count(time_column).alias("_timed"),
    )
    return grouped.where(F.col("_timed") > 0).select(
        "window_start", "window_end", *keys, "txn_count", "amount_total"
    )


def windowed_totals_stream(
    df: DataFrame,
    time_column: str = "txndate",
    duration: str = "10 minutes",
    keys: Sequence[str] = ("city", "state"),
    amount: str = "amount",
) -> DataFrame:
    """Windowed totals for a stream with a watermark on ``time_column``.

    Rows without a time are filtered out first so that no state is kept for them.
    """
    grouped = totals_by(df.where(F.col(time_column).isNotNull()), [windowed(time_column, duration).alias("w"), *keys], amount)
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        "txn_count",
        "amount_total",
    )


def windowed_counts(
    df: DataFrame,
    time_column: str = "timestamp",
    duration: str | int = "1 day",
    keys: Sequence[str] = ("profession",),
) -> DataFrame:
    """Row counts per fixed event-time window and key (rows without a time left out)."""
    start, end = time_bucket(time_column, duration)
    grouped = df.groupBy(start.alias("window_start"), end.alias("window_end"), *keys).agg(
        F.count(F.lit(1)).alias("count"), F.count(time_column).alias("_timed")
    )
    return grouped.where(F.col("_timed") > 0).select("window_start", "window_end", *keys, "count")


def partition_offsets(df: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets and time range.

    Rows repeated in an archive share an offset, so ``records`` counts distinct offsets.
    """
    return df.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def batch_audit(df: DataFrame, batch: str = "batch", id_column: str = "custid") -> DataFrame:
    """Per batch id: rows, distinct rows, repeated rows and distinct ids.

    Rows compare over all columns with NULLs equal to each other.  The work runs in three
    reducing steps (distinct rows, then ids within a batch, then batches) so that no step
    collects a batch's rows into one task.
    """
    columns = df.columns
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(batch, id_column).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    out = per_id.groupBy(batch).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(id_column).alias("customers"),
    )
    return out.select(
        batch,
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "customers",
    )


def refund_share_by(df: DataFrame, keys: Sequence[str | Column], amount: str = "amount") -> DataFrame:
    """Per group: transactions, refunds (negative amounts) and the refunds' share of them."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col(amount) < 0).alias("refunds"),
    )
    return out.withColumn("refund_share", F.col("refunds") / F.col("txn_count"))
