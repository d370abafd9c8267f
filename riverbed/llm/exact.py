"""Exact deduplication with a stream whose keyed state is kept on disk and never expires.

The state holds, for each digest of a normalised text, the smallest identifier seen, the place
of that row's content (file and row number) and how often the digest came.  Texts themselves are
not in the state: where a digest came more than once, the full texts are fetched and compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.links import may_match, placed, without
from riverbed.session import ROCKSDB_STATE, new_work_dir

# State is loaded only while a task works on it, so that a run's partitions, however many, do not all
# keep files open on the executors.
STATE_CONF = {
    **ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hex."""
    return F.sha2(text, 256)


def remember_digests(fingerprints: DataFrame, checkpoint: str) -> DataFrame:
    """Run a stream of (``digest``, ``row``) to its end; return what its state then holds.

    The state lives in ``checkpoint``: a later run on the same folder adds the rows that came
    since.  Returns a row per digest: ``digest``, ``first`` (the smallest row) and ``n``.
    """
    spark = fingerprints.sparkSession
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        seen = fingerprints.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        stream = (seen.writeStream.outputMode("update").format("noop")
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        stream.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(checkpoint)
    first, n = state.schema["value"].dataType.names
    return state.select("key.digest", F.col(f"value.{first}").alias("first"), F.col(f"value.{n}").alias("n"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = text_digest, filter_bits: int = 1 << 23) -> DataFrame:
    """Group the rows of a table read from files by equal normalised text.

    Returns one row per input row: ``row`` (its identifier and place), ``digest``, ``first`` (the
    row of its group that stays: smallest identifier, NULL last, then by place) and ``group_size``.
    NULL and empty texts are equal; repeated rows are copies of each other.

    Equal digests are trusted only after the full texts were compared; where texts with one
    digest differ, each text is a group of its own.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-copies")
    rows = placed(docs, id_col, text_col).withColumn("text", normalised(F.col("text")))
    rows = rows.withColumn("digest", digest(F.col("text")))
    rows.select("digest", "row").write.parquet(f"{work}/fingerprints")
    prints = spark.read.parquet(f"{work}/fingerprints")
    stream = spark.readStream.schema(prints.schema).parquet(f"{work}/fingerprints")
    state = remember_digests(stream, f"{work}/state")
    by_digest = prints.join(state.withColumnRenamed("n", "group_size"), "digest")

    hits = may_match(rows.select("digest", "text", "row"), state.where("n > 1"), "digest", filter_bits)
    texts = hits.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
    texts.groupBy("digest").count().where("count > 1").select("digest").write.parquet(f"{work}/differing")
    differing = spark.read.parquet(f"{work}/differing")
    if differing.isEmpty():
        return by_digest.select("row", "digest", "first", "group_size")
    apart = rows.select("digest", "text", "row").join(differing, "digest")
    groups = apart.groupBy("digest", "text").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size"))
    return (by_digest.join(differing, "digest", "left_anti").select("row", "digest", "first", "group_size")
            .unionByName(apart.join(groups, ["digest", "text"]).select("row", "digest", "first", "group_size")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The table with one row of each group of equal texts, its columns as they were."""
    return without(docs, id_col, text_col, find_copies(docs, id_col, text_col).where("row != first"))
