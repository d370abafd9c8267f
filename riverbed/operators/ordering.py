"""First rows in a stated order: heads, previews and file batch plans."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.session import ensure_checkpoint_dir


def head(df: DataFrame, order: Sequence[str | Column], n: int = 3, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    A DataFrame has no input order of its own, so the order is explicit.  Spark plans the
    sort and limit as a per-partition top-n followed by one merge of n rows per partition.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


class Preview(NamedTuple):
    """A table's schema and its first rows in a stated order."""

    schema: StructType
    rows: DataFrame


def preview(df: DataFrame, order: Sequence[str] | None = None, n: int = 20) -> Preview:
    """Schema and the first ``n`` rows ordered ascending by ``order`` (NULLs first)."""
    cols = list(order) if order is not None else df.columns
    rows = df.orderBy(*(F.col(c).asc_nulls_first() for c in cols)).limit(n)
    return Preview(df.schema, rows)


def _range_parts(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with their partition index."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.withColumn("_part", F.spark_partition_id())


def _materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    Range partitioning samples its bounds each time the plan runs, so the two branches
    of a rank (partition sizes, and the rows themselves) must read one written copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the total order ``order`` (which must be unique).

    The rows are never gathered in one task: they are range-partitioned on the order,
    numbered inside each partition, and shifted by the row counts of the partitions
    before them, a table of one row per partition.
    """
    parts = _range_parts(df, order, partitions)
    # the id's low 33 bits count rows within the task, in the sorted order
    local = _materialized(
        parts.withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1
        )
    )
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    # one row per partition: a size bound set by the partition count
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.select(*df.columns, (F.col("_before") + F.col("_local")).alias(name))


def running_max(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Each row with the maximum of ``value`` over all rows up to it in ``order``.

    Computed per range partition, then carried across partitions with the maxima of the
    partitions before each one (one row per partition), so no task sees every row.
    """
    parts = _range_parts(df, [order], partitions)
    upto = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _materialized(parts.withColumn("_local_max", F.max(value).over(upto)))
    part_max = local.groupBy("_part").agg(F.max(value).alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_part_max").over(earlier).alias("_carried"))
    joined = local.join(F.broadcast(carried), "_part")
    return joined.select(*df.columns, F.greatest("_local_max", "_carried").alias(name))


def file_batch_plan(lines: DataFrame, files_per_batch: int = 2) -> DataFrame:
    """Which micro-batch reads each landed file when a stream takes n files per batch.

    Files are ordered by modification time, ties by name; the i-th file (from 0) goes to
    batch ``i // n``.  Lines are counted per file first, and the files are ranked
    without gathering them in one task.
    """
    files = lines.groupBy("file_name", "file_time").agg(F.count(F.lit(1)).alias("lines"))
    ranked = global_rank(files, ["file_time", "file_name"], "_rank")
    return ranked.select(
        "file_name",
        "file_time",
        F.floor((F.col("_rank") - 1) / F.lit(files_per_batch)).cast("bigint").alias("batch_id"),
        "lines",
    )


def late_rows(
    rows: DataFrame,
    files_per_batch: int = 2,
    time_column: str = "txndate",
    delay_seconds: int = 600,
) -> DataFrame:
    """Rows a watermark of ``delay`` drops when files stream n per micro-batch.

    ``rows`` holds every line of the landed files with file_name, file_time, line_no and
    the event time (NULL where absent).  Files are ordered by (file_time, file_name) and
    the i-th goes to batch ``i // n``.  With M(b) the greatest event time seen in batches
    0..b, a row of batch b is late when its time is at or before M(b-2) - delay: the
    watermark a batch filters with trails the data by one batch.

    One aggregate reduces the rows to one row per file; files are ranked and batch maxima
    carried forward without gathering them in one task, and each row is then matched to
    its file's cutoff.
    """
    files = rows.groupBy("file_name", "file_time").agg(F.max(time_column).alias("_file_max"))
    ranked = global_rank(files, ["file_time", "file_name"], "_rank")
    files = ranked.select(
        "file_name",
        F.floor((F.col("_rank") - 1) / F.lit(files_per_batch)).cast("bigint").alias("batch_id"),
        "_file_max",
    )
    batches = files.groupBy("batch_id").agg(F.max("_file_max").alias("_batch_max"))
    seen = running_max(batches, "batch_id", "_batch_max", "_seen_max")
    # M(b-2) is carried to batch b by shifting the batch id; batch ids are dense from 0
    cutoffs = seen.select(
        (F.col("batch_id") + 2).alias("batch_id"),
        (F.col("_seen_max") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("cutoff"),
    )
    file_cutoffs = files.join(cutoffs, "batch_id").select("file_name", "batch_id", "cutoff")
    # A row without a time is never late.  Written with coalesce, the condition implies
    # no NOT NULL filter that Spark would push below (and repeat) the decode of the time.
    return (
        rows.join(file_cutoffs, "file_name")
        .where(F.coalesce(F.col(time_column) <= F.col("cutoff"), F.lit(False)))
        .select("file_name", "line_no", time_column, "batch_id", "cutoff")
    )


def first_occurrences(lines: DataFrame, within: Sequence[str] = ("file_name",), order: str = "line_no") -> DataFrame:
    """Each distinct line once per group (a file), at its first position, with its count.

    Producers that resend a line inside one file leave it twice; this keeps the first.
    Lines are grouped by file and text, so no group is larger than the copies of one line.
    """
    return lines.groupBy(*within, "value").agg(
        F.min(order).alias(order), F.count(F.lit(1)).alias("copies")
    )


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose lines are identical to an earlier file's: repeated deliveries.

    Each file gets an order-sensitive fingerprint (a sum of 64-bit hashes of line number
    and text, kept as a decimal so it cannot overflow) and its line count.  Files sharing
    both are copies; each copy is listed with the first file of its group by
    (file_time, file_name), never as all pairs.
    """
    per_file = lines.groupBy("file_name").agg(
        F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "value").cast("decimal(38,0)")).alias("_fp"),
        F.sum(F.hash("line_no", "value").cast("bigint")).alias("_fp2"),
    )
    content = ["lines", "_fp", "_fp2"]
    first = per_file.groupBy(*content).agg(F.min(F.struct("file_time", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    copies = per_file.join(first.where("_n > 1"), content).where(F.struct("file_time", "file_name") != F.col("_first"))
    return copies.select("file_name", "file_time", "lines", F.col("_first.file_name").alias("copy_of"))
