"""A Parquet table with one row per key that merges changes by rewriting only what they touch.

Rows lie in buckets by a hash of the key, each in a folder of its own.  A manifest names the folder
of every bucket.  A merge writes new folders for the buckets it changes and then one new manifest;
until that is there, readers see the table as it was, and after it they see all of the merge.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.streaming.sinks import _fs_path, path_exists

CHANGES = ("inserted", "updated", "deleted", "unchanged")


def publish(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Make a manifest the newest of a folder, at once; a second writer of the same number fails."""
    number = 1 + max(manifest_numbers(spark, folder), default=0)
    draft, fs = _fs_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    target, _ = _fs_path(spark, f"{folder}/{number}.json")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another writer published {target}")


def manifest_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the manifests published in a folder."""
    path, fs = _fs_path(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read_manifest(spark: SparkSession, folder: str, number: int | None = None) -> dict | None:
    """The manifest with a number, by default the newest; None if there is none."""
    number = number or max(manifest_numbers(spark, folder), default=0)
    if not number:
        return None
    path, fs = _fs_path(spark, f"{folder}/{number}.json")
    file = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
    finally:
        file.close()


@dataclass(frozen=True)
class KeyedTable:
    """One row per ``key`` with columns ``schema`` (DDL, key included), stored at ``path``.

    Choose ``buckets`` so that one suits a task; the first merge fixes their number.  One job at a
    time may merge.  Folders of earlier versions stay until their owner removes them.
    """

    path: str
    key: str
    schema: str
    buckets: int = 64

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows after the last merge; none before the first."""
        manifest = read_manifest(spark, f"{self.path}/manifests") or {"buckets": {}}
        return self._rows(spark, [b["path"] for b in manifest["buckets"].values()])

    def merged(self, spark: SparkSession) -> list[dict]:
        """What each merge did: its ``label``, the keys ``CHANGES`` counts, and ``rows`` in the table after it."""
        folder = f"{self.path}/manifests"
        return [read_manifest(spark, folder, n)["report"] for n in manifest_numbers(spark, folder)]

    def merge(self, changes: DataFrame, label: str | int, newer: Sequence[str] = ()) -> None:
        """Put each row of ``changes`` in place of its key's row; where ``deleted`` is true, remove it.

        ``changes`` has the table's columns and ``deleted``, one row per key, none NULL.  With ``newer``, a
        row stays if it is greater in these columns than its change.  Labels must grow from merge to
        merge: one that is not greater than the last was merged before, and changes nothing.
        """
        spark = changes.sparkSession
        manifest = read_manifest(spark, f"{self.path}/manifests") or {"count": self.buckets, "buckets": {}}
        if "report" in manifest and label <= manifest["report"]["label"]:
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(manifest["count"])).cast("int")
        touched = [str(r[0]) for r in changes.select(bucket).distinct().collect()]  # one row per bucket at most
        current = self._rows(spark, [manifest["buckets"][b]["path"] for b in touched if b in manifest["buckets"]])

        columns = current.columns
        old = current.select(self.key, F.struct(*columns).alias("old"))
        new = changes.select(self.key, F.struct(*columns).alias("new"), F.coalesce("deleted", F.lit(False)).alias("deleted"))
        had, given = F.col("old").isNotNull(), F.col("new").isNotNull()
        taken = given
        if newer:
            old_at, new_at = (F.struct(*(f"{side}.{c}" for c in newer)) for side in ("old", "new"))
            taken = given & (~had | (new_at >= old_at))
        live = F.when(taken, ~F.col("deleted")).otherwise(had)
        row = F.when(taken, F.col("new")).otherwise(F.col("old"))
        change = (F.when(~given, None).when(live & ~had, "inserted").when(had & ~live, "deleted")
                  .when(live & taken & ~F.col("new").eqNullSafe(F.col("old")), "updated").otherwise("unchanged"))
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        merged = new.join(old, self.key, "full_outer").select(
            row.alias("row"), live.alias("_live"), change.alias("_change"))
        merged = merged.select("row.*", "_live", "_change").withColumn("_bucket", bucket)
        merged.repartition("_bucket").write.partitionBy("_bucket").parquet(folder)

        report = {"label": label, **dict.fromkeys(CHANGES, 0)}
        buckets = {b: held for b, held in manifest["buckets"].items() if b not in touched}
        if path_exists(spark, f"{folder}/_SUCCESS") and touched:
            # A bucket has a handful of these rows.
            written = spark.read.schema("_live BOOLEAN, _change STRING, _bucket INT").parquet(folder)
            for r in written.groupBy("_bucket", "_live", "_change").count().collect():
                held = buckets.setdefault(str(r["_bucket"]), {"path": f"{folder}/_bucket={r['_bucket']}", "rows": 0})
                held["rows"] += r["count"] if r["_live"] else 0
                if r["_change"]:
                    report[r["_change"]] += r["count"]
        report["rows"] = sum(held["rows"] for held in buckets.values())
        publish(spark, f"{self.path}/manifests", {"count": manifest["count"], "buckets": buckets, "report": report})

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, _live BOOLEAN"
        rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        # Rows deleted by the merge that wrote them stay in its files, to be counted.
        return rows.where("_live").drop("_live")


def keyed_table_writer(table: KeyedTable, newest: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the newest row per key, by the columns ``newest``."""
    def write(df: DataFrame, batch_id: int) -> None:
        columns = [c for c in df.columns if c != table.key]
        order = F.struct(*newest)
        last = df.where(F.col(table.key).isNotNull()).groupBy(table.key).agg(F.max_by(F.struct(*columns), order).alias("row"))
        table.merge(last.select(table.key, "row.*", F.lit(False).alias("deleted")), batch_id, newest)

    return write


def within_ranges(batch: DataFrame, groups: Sequence[str], place: str) -> Column:
    """A filter for rows of the batch's groups whose ``place`` lies in the span the batch has there.

    It reads the batch once, for one row per group; the filter lets Parquet skip what lies elsewhere.
    """
    spans = batch.groupBy(*groups).agg(F.min(place).alias("low"), F.max(place).alias("high")).collect()
    near = (reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.lit(s[g])) for g in groups))
            & F.col(place).between(s["low"], s["high"]) for s in spans)
    return reduce(lambda a, b: a | b, near, F.lit(False))


def unseen(batch: DataFrame, stored: DataFrame, groups: Sequence[str] = ("topic", "partition"), place: str = "offset") -> DataFrame:
    """One row of each message of a batch that is not stored yet, however long ago that was.

    A message is named by ``groups`` and ``place``.  In a stream that goes on, new messages lie behind the
    stored ones, so that next to nothing is read of these.
    """
    names = [*groups, place]
    known = stored.where(within_ranges(batch, groups, place)).select(*names)
    return batch.dropDuplicates(names).join(known, names, "left_anti")
