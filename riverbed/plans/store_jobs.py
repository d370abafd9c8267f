"""Jobs over the customer table that earlier loads appended to.

The table is reached through :class:`~riverbed.sources.store.StoreTable`: over JDBC with
caller-supplied credentials, or as Parquet.  The ``(spark, tables_dir)`` functions use the
``customer_store`` table of a tables folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import aggregates, compaction, ordering
from riverbed.sources.store import StoreTable, read_connector, read_store, read_store_sliced
from riverbed.sources.tables import table_path

log = logging.getLogger(__name__)

STORE_ORDER = ("custid", "batch", "firstname", "lastname", "age", "profession")
STORE_COLUMNS = ("custid", "firstname", "lastname", "age", "profession", "batch")


def customer_store(tables_dir: str) -> StoreTable:
    """The ``customer_store`` table of a tables folder."""
    return StoreTable(table="customer_store", path=table_path(tables_dir, "customer_store"))


def number_stats(spark: SparkSession, tables_dir: str, column: str = "age") -> DataFrame:
    """Count, total, maximum, minimum and mean of the customers' ages in one pass."""
    return aggregates.number_stats(read_store(spark, customer_store(tables_dir)), column)


def number_shift_odd(spark: SparkSession, tables_dir: str, column: str = "age") -> DataFrame:
    """Ages plus 5 (as BIGINT), keeping odd results, with each row's custid and batch."""
    return aggregates.shift_keep_odd(read_store(spark, customer_store(tables_dir)), column, 5, keep=("custid", "batch"))


def store_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First n rows of the customer table in a stated order; the schema goes to the log."""
    p = ordering.preview(read_store(spark, customer_store(tables_dir)), STORE_ORDER, n)
    fields = (f"{f.name} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in p.schema)
    log.warning("customer table schema: %s", ", ".join(fields))
    return p.rows.select(*STORE_COLUMNS)


def store_parallel_scan(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The whole customer table read in k parallel slices of the id range."""
    return read_store_sliced(spark, customer_store(tables_dir), "custid", k).select(*STORE_COLUMNS)


def store_connector_read(spark: SparkSession, tables_dir: str, connector: str = "parquet") -> DataFrame:
    """The customer table through a connector named by the caller (here Spark's Parquet)."""
    return read_connector(spark, connector, {"path": table_path(tables_dir, "customer_store")})


def store_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch id: rows, distinct rows, repeated rows and customers, to find double writes."""
    return aggregates.batch_audit(read_store(spark, customer_store(tables_dir)), "batch", "custid")


def store_latest_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table's current row per customer: newest batch, ties by the least row."""
    return compaction.current_rows(read_store(spark, customer_store(tables_dir)))
