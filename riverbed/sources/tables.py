"""Named Parquet tables kept side by side in one folder as ``<name>.parquet``, a file or a folder of files each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A table's path as a pattern, for streams: they take a single file only where a pattern finds it."""
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    return spark.read.parquet(table_path(tables_dir, name))
