"""Database tables: JDBC scans in parallel slices, external connectors, Parquet stand-ins.

Credentials and connection options always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StoreTable:
    """A table reached over JDBC (``url`` and ``table``) or kept as Parquet at ``path``."""

    table: str | None = None
    url: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None


def read_store(spark: SparkSession, store: StoreTable) -> DataFrame:
    """Read the whole table."""
    if store.url:
        return spark.read.jdbc(store.url, store.table, properties=dict(store.properties))
    return spark.read.parquet(store.path)


def slice_bounds(k: int, lower: int, upper: int) -> list[int]:
    """The k-1 inner boundaries that split [lower, upper) into k strides."""
    if k < 1:
        raise ValueError("k must be at least 1")
    k = max(1, min(k, upper - lower)) if upper > lower else 1
    stride = (upper - lower) // k
    return [lower + i * stride for i in range(1, k)]


def slice_predicates(column: str, k: int, lower: int, upper: int) -> list[str]:
    """WHERE clauses for k slices of ``column``; together they cover every row once.

    The bounds only split the work: the first slice also takes NULLs and values below
    ``lower``, the last takes values at or above its start.
    """
    bounds = slice_bounds(k, lower, upper)
    if not bounds:
        return ["1=1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def slice_of(column: str, k: int, lower: int, upper: int) -> Column:
    """The 0-based slice each row falls in under :func:`slice_predicates`."""
    bounds = slice_bounds(k, lower, upper)
    c = F.col(column)
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(c < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return F.when(c.isNull(), F.lit(0)).otherwise(expr)


def read_store_sliced(
    spark: SparkSession,
    store: StoreTable,
    column: str = "custid",
    k: int = 8,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Read the whole table in k parallel slices of ``column``'s range.

    Over JDBC each slice is its own query (one task each).  Default bounds are the
    column's minimum and maximum, fetched with one aggregate query.  A Parquet table is
    already read in parallel by file splits, so the slices do not apply there.
    """
    if not store.url:
        return read_store(spark, store)
    props = dict(store.properties)
    if lower is None or upper is None:
        bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {store.table}) b"
        row = spark.read.jdbc(store.url, bounds_query, properties=props).first()
        lower = row["lo"] if lower is None else lower
        upper = row["hi"] if upper is None else upper
    if lower is None or upper is None:
        return read_store(spark, store)
    return spark.read.jdbc(store.url, store.table, predicates=slice_predicates(column, k, lower, upper + 1), properties=props)


def read_connector(spark: SparkSession, connector: str, options: Mapping[str, str], table: str | None = None, table_option: str = "table") -> DataFrame:
    """Read through an external table connector named by the caller (format name + options)."""
    r = spark.read.format(connector).options(**dict(options))
    if table is not None:
        r = r.option(table_option, table)
    return r.load()
