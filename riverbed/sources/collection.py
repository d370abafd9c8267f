"""A small list of values as a one-column table, for trying a job on a handful of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, values: Iterable, name: str = "x", spark_type: str = "int") -> DataFrame:
    """A DataFrame with one column ``name`` holding ``values`` and a 0-based ``pos`` order key.

    A DataFrame has no input order of its own, so ``pos`` keeps the list's order for jobs
    that take the first rows.
    """
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"pos BIGINT, {name} {spark_type.upper()}")
