"""Arrow batches of documents, small enough that long texts fit in a Python worker."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Per application, the folder that workers fetch the package from; it goes when the process ends.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, as they may not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package, folder = Path(__file__).resolve().parents[1], tempfile.TemporaryDirectory()
        context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name))
        _shipped[context.applicationId] = folder


def limit_batches(spark: SparkSession, rows: int = 512) -> None:
    """Let the session hand Python workers at most ``rows`` rows at a time, from now on.

    Spark reads the setting when a plan runs, so it cannot be put back before.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def map_rows(df: DataFrame, func: Callable, schema: str, rows: int = 512) -> DataFrame:
    """``df.mapInArrow`` with at most ``rows`` rows per batch; see :func:`limit_batches`."""
    ship_package(df.sparkSession)
    limit_batches(df.sparkSession, rows)
    return df.mapInArrow(func, schema)
