"""An archive of topic messages that holds each once, in large files that replays can pick from.

Every micro-batch adds a part: a folder of files sorted by topic, partition and offset, and a table of
the offsets each file holds.  Small parts are merged into larger ones between batches.  A manifest
names the parts that count, so a failed write or merge leaves the archive as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.topics import RECORD_DDL, replay_predicate
from riverbed.streaming.keyed_table import publish, read_manifest, unseen

PLACE = ("topic", "partition", "offset")
FILE_DDL = "file STRING, bytes BIGINT, topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT, messages BIGINT"


@dataclass(frozen=True)
class MessageArchive:
    """Messages stored at ``path``.

    Once more than ``small_parts`` parts hold less than ``large_bytes`` each, they are merged into one, in
    files of about ``file_bytes``.  One stream at a time may write.
    """

    path: str
    file_bytes: int = 512 << 20
    large_bytes: int = 64 << 30
    small_parts: int = 20

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """A ``foreachBatch`` function: store the batch's messages that the archive lacks."""
        spark = batch.sparkSession
        manifest = read_manifest(spark, f"{self.path}/manifests") or {"batch": -1, "parts": []}
        if batch_id <= manifest["batch"]:
            return
        batch.persist()  # so that its source is read once
        try:
            part = self._write(unseen(batch, self.read(spark)).repartitionByRange(*PLACE))
        finally:
            batch.unpersist()
        parts = [*manifest["parts"], *([part] if part["messages"] else [])]
        publish(spark, f"{self.path}/manifests", {"batch": batch_id, "parts": parts})
        if sum(p["bytes"] < self.large_bytes for p in parts) > self.small_parts:
            self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge the small parts into one with few large files.  Streams and readers go on as before."""
        manifest = read_manifest(spark, f"{self.path}/manifests") or {"parts": []}
        small = [p for p in manifest["parts"] if p["bytes"] < self.large_bytes]
        if len(small) > 1:
            files = max(1, round(sum(p["bytes"] for p in small) / self.file_bytes))
            merged = self._write(self._messages(spark, [f"{self.path}/{p['id']}/messages" for p in small])
                                 .repartitionByRange(files, *PLACE))
            parts = [p for p in manifest["parts"] if p not in small] + [merged]
            publish(spark, f"{self.path}/manifests", {**manifest, "parts": parts})

    def files(self, spark: SparkSession) -> DataFrame:
        """The offset range that each file holds of each topic partition."""
        parts = (read_manifest(spark, f"{self.path}/manifests") or {"parts": []})["parts"]
        if not parts:
            return spark.createDataFrame([], FILE_DDL)
        return spark.read.schema(FILE_DDL).parquet(*(f"{self.path}/{p['id']}/files" for p in parts))

    def read(self, spark: SparkSession, starts: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
        """All messages, or those of the topics named from the given offsets on, inclusive.

        A replay opens only files that hold such messages.  Partitions that are not named start at
        their earliest offset.
        """
        if starts is None:
            parts = (read_manifest(spark, f"{self.path}/manifests") or {"parts": []})["parts"]
            return self._messages(spark, [f"{self.path}/{p['id']}/messages" for p in parts])
        wanted = F.lit(False)
        for topic, offsets in starts.items():
            wanted = wanted | ((F.col("topic") == topic) & replay_predicate(offsets))
        held = self.files(spark).withColumn("offset", F.col("last_offset"))
        return self._messages(spark, [r[0] for r in held.where(wanted).select("file").distinct().collect()], wanted)

    def _messages(self, spark: SparkSession, paths: list[str], wanted: Column | None = None) -> DataFrame:
        rows = spark.read.schema(RECORD_DDL).parquet(*paths) if paths else spark.createDataFrame([], RECORD_DDL)
        return rows if wanted is None else rows.where(wanted)

    def _write(self, rows: DataFrame) -> dict:
        """Write a part and its table of files; return what the manifest says about it."""
        spark, part = rows.sparkSession, uuid.uuid4().hex
        rows.sortWithinPartitions(*PLACE).write.parquet(f"{self.path}/{part}/messages")
        held = spark.read.schema(RECORD_DDL).parquet(f"{self.path}/{part}/messages").groupBy(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"), "topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))
        held.coalesce(1).write.parquet(f"{self.path}/{part}/files")  # a row per file and partition in it
        files = spark.read.schema(FILE_DDL).parquet(f"{self.path}/{part}/files")
        per_file = files.groupBy("file").agg(F.max("bytes").alias("bytes"), F.sum("messages").alias("messages"))
        total = per_file.agg(F.sum("bytes"), F.sum("messages")).first()
        return {"id": part, "bytes": total[0] or 0, "messages": total[1] or 0}
