"""Generated (timestamp, value) ticks for smoke-testing a stream end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_rate(spark: SparkSession, rows_per_second: int = 1000, partitions: int | None = None) -> DataFrame:
    """Spark's rate source: ``rows_per_second`` rows of (timestamp, value)."""
    r = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        r = r.option("numPartitions", partitions)
    return r.load()


def read_rate_batches(spark: SparkSession, rows_per_batch: int, start_ms: int = 0, advance_ms: int = 1000) -> DataFrame:
    """Repeatable ticks: a fixed number of rows per micro-batch with fixed timestamps."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("startTimestamp", start_ms)
        .option("advanceMillisPerBatch", advance_ms)
        .load()
    )
