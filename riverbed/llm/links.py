"""Helpers for links between rows: a filter of fixed size for join keys, and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import new_work_dir


def placed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of a table read from files, each as ``doc``, with its ``text`` and its own name ``row``.

    ``row`` holds the identifier and the row's place, file and row number, so that repeated rows
    and rows without an identifier can be told apart.  It sorts by identifier, NULL last.
    """
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).cast("bigint").alias("id"),
                   F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"), row.alias("row"))


def without(docs: DataFrame, id_col: str, text_col: str, dropped: DataFrame) -> DataFrame:
    """The table without the rows named in ``dropped`` (``row``), its columns as they were.

    The names are written out first: Spark then knows their size, and broadcasts them only if
    they are few.
    """
    work = new_work_dir(docs.sparkSession, "dropped")
    dropped.select("row").write.parquet(work)
    return placed(docs, id_col, text_col).join(
        docs.sparkSession.read.parquet(work), "row", "left_anti").select("doc.*")


def may_match(rows: DataFrame, keys: DataFrame, column: str, bits: int = 1 << 23) -> DataFrame:
    """The rows whose ``column`` may be among ``keys``, so that a join need not shuffle the others.

    The keys' hashes set bits in a bitmap of fixed size, one mebibyte by default, which is safe
    to broadcast however many keys there are.  No matching row is lost; some others stay.
    """
    def slot() -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits)) + 1

    bitmap = (keys.select(slot().alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bitmap")))
    keyed = rows.select("*", F.bitmap_bucket_number(slot()).alias("_bucket"),
                        F.bitmap_bit_position(slot()).alias("_position"))
    byte = F.expr("int(conv(hex(substring(_bitmap, int(_position div 8) + 1, 1)), 16, 10))")
    is_set = F.getbit(byte, F.expr("int(_position % 8)")) == 1
    return keyed.join(F.broadcast(bitmap), "_bucket").where(is_set).select(*rows.columns)


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (``a``, ``b``), which may repeat.

    Returns ``node`` and ``component``, the least node that links lead to, for each node of a link.
    Each round takes the least component among a node's neighbours and then that component's own,
    so long chains close in few rounds; its result is written out before the next one reads it.
    """
    spark, work = links.sparkSession, new_work_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both.write.parquet(f"{work}/links")
    both = spark.read.parquet(f"{work}/links")
    both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")).write.parquet(f"{work}/0")
    known, step = spark.read.parquet(f"{work}/0"), 0
    while True:
        step += 1
        seen = both.join(known.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        nearer = known.join(seen.withColumnRenamed("a", "node"), "node").select(
            "node", "component", F.least("component", "near").alias("near"))
        jump = known.select(F.col("node").alias("near"), F.col("component").alias("far"))
        nearer.join(jump, "near", "left").select(
            "node", F.least("near", "far").alias("component"),
            (F.least("near", "far") != F.col("component")).alias("moved")).write.parquet(f"{work}/{step}")
        known = spark.read.parquet(f"{work}/{step}")
        if known.where("moved").isEmpty():
            return known.select("node", "component")
        known = known.drop("moved")
