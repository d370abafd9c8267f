"""Hard negatives for contrastive training: the closest rows of other labels that are not too close.

Rows lie in buckets of similar length.  Each bucket sorts its rows by every coordinate of their
directions.  For an anchor and the least score that can still matter, every coordinate has a range
of feasible values; rows inside the ranges of the anchor's strongest coordinates are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import ship_package
from riverbed.session import new_work_dir

# Rounding of directions may move a value by less than this.
SLACK = 1e-9


@dataclass(frozen=True)
class HardNegatives:
    """How many positives and negatives to find, and how hard a negative must be.

    A negative's score lies between ``least_percent`` and ``most_percent`` of the positive's.  Vectors are
    compared as whole numbers, ``scale`` times their components rounded down.  ``focus`` coordinates
    choose the candidates; ``bucket_rows`` and ``block_anchors`` bound what a task holds.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    focus: int = 4
    probe_rows: int = 512
    bucket_rows: int = 16384
    block_anchors: int = 8192


class Bucket:
    """Rows of similar length, with sorted lists of their directions' coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, how: HardNegatives):
        # In order of id, so that a stable sort by score leaves ties to the smaller id.
        order = np.argsort(ids)
        self.how, self.ids, self.labels = how, ids[order], labels[order]
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        # Products of such lengths are whole numbers that doubles hold exactly.
        self.number = np.float64 if self.longest < 2 ** 26 else np.int64
        self.vectors = vectors[order].astype(self.number)
        directions = vectors[order] / np.maximum(lengths[order], 1)[:, None]
        self.places = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.places, axis=0).T.copy()

    def score(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        kind = self.number if np.linalg.norm(anchor.astype(np.float64)) < 2 ** 26 else np.int64
        return (self.vectors[rows].astype(kind, copy=False) @ anchor.astype(kind)).astype(np.int64)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more, in order of id."""
        if least <= 0:
            return np.arange(len(self.ids))
        length = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        cosine = least / max(length * self.longest, SLACK)
        if cosine > 1 + SLACK:
            return np.zeros(0, np.int64)
        # A row within this angle of the anchor is as far from an axis as the anchor, give or take it.
        angle = np.arccos(min(cosine, 1.0))
        direction = anchor / length
        met = np.zeros(len(self.ids), np.int8)
        strongest = np.argsort(-np.abs(direction), kind="stable")[:self.how.focus]
        for axis in strongest:
            off = np.arccos(np.clip(direction[axis], -1, 1))
            low, high = np.cos(min(np.pi, off + angle)) - SLACK, np.cos(max(0.0, off - angle)) + SLACK
            first, last = np.searchsorted(self.sorted[axis], [low, high])
            met[self.places[first:last, axis]] += 1
        return np.flatnonzero(met == len(strongest))

    def best(self, anchor: np.ndarray, wanted: np.ndarray, spans: list[tuple[float, float]], n: int) -> list[tuple]:
        """For each span of scores, the first ``n`` wanted rows in it: (span, ids, scores).

        The rows probed first give a score that later ones must reach to matter.
        """
        def first(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            rows = rows[wanted[rows]]
            scores = self.score(anchor, rows)
            order = np.argsort(-scores, kind="stable")
            rows, scores = rows[order], scores[order]
            found = []
            for low, high in spans:
                start = np.searchsorted(-scores, -high)
                part = slice(start, min(start + n, np.searchsorted(-scores, -low, side="right")))
                found.append((rows[part], scores[part]))
            return found

        if not spans:
            return []
        probed = first(np.arange(min(len(self.ids), self.how.probe_rows)))
        least = min((scores[-1] if len(scores) == n else low
                     for (low, high), (_, scores) in zip(spans, probed) if low <= high), default=np.inf)
        return [(i, self.ids[rows], scores) for i, (rows, scores) in enumerate(first(self.candidates(anchor, least)))]


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    joined = lists.combine_chunks()
    return np.asarray(joined.flatten(), np.int64).reshape(len(joined), -1)


def _search(rows: DataFrame, anchors: DataFrame, buckets: int, blocks: int, how: HardNegatives, positives: bool) -> DataFrame:
    """Compare every block of anchors with every bucket of rows; each pair of them is a task's group."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"anchor": [], "positive": [], "positive_score": [], "found": [], "score": []}
        if left.num_rows and right.num_rows:
            bucket = Bucket(*(np.asarray(left[c]) for c in ("id", "label")), _matrix(left["vector"]), how)
            vectors = _matrix(right["anchor_vector"])
            for anchor, label, vector, pairs in zip(*(right[c].to_pylist() for c in ("anchor", "anchor_label")), vectors,
                                                    right["positives"].to_pylist()):
                if positives:
                    wanted, spans, n = (bucket.labels == label) & (bucket.ids != anchor), [(-np.inf, np.inf)], how.positives
                    pairs = [{"found": None, "score": None}]
                else:
                    wanted, n = bucket.labels != label, how.negatives
                    # Whole numbers between the two percentages of the positive's score.
                    spans = [(-(-how.least_percent * p["score"] // 100), how.most_percent * p["score"] // 100) for p in pairs]
                for i, ids, scores in bucket.best(vector, wanted, spans, n):
                    out["anchor"] += [anchor] * len(ids)
                    out["positive"] += [pairs[i]["found"]] * len(ids)
                    out["positive_score"] += [pairs[i]["score"]] * len(ids)
                    out["found"] += ids.tolist()
                    out["score"] += scores.tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (buckets, blocks)]
    left = rows.withColumn("block", each[1]).groupBy("bucket", "block")
    right = anchors.withColumn("anchor_bucket", each[0]).groupBy("anchor_bucket", "anchor_block")
    return left.cogroup(right).applyInArrow(
        compare, "anchor bigint, positive bigint, positive_score bigint, found bigint, score bigint")


def _ranked(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` best rows found for each key, with their ``rank``."""
    by_score = Window.partitionBy(*keys).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n)


def mine_negatives(table: DataFrame, anchors: Column, how: HardNegatives = HardNegatives(), id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, find the hardest negatives.

    An anchor's positives are the rows of its label with the highest scores (inner products), its
    negatives rows of other labels; ties go to the smaller id.  ``anchors`` says which rows are anchors.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; a pair without a negative in range has no row.

    Rows take no part if their id, label or vector is NULL, or if the vector holds a NULL or a number
    that is not finite or too large for exact products.  An id names one row: of rows that repeat
    it, the least takes part.  Shorter vectors count as filled up with zeros.
    """
    spark, work = table.sparkSession, new_work_dir(table.sparkSession, "hard-negatives")
    scaled = F.transform(vector_col, lambda x: x.cast("double") * how.scale)
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                        scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Not true if a component is NULL or undefined.
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL").where(size < float(1 << 61))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x))).groupBy("id").agg(
        F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    counted = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    n, n_anchors, width = (x or 0 for x in counted)
    buckets, blocks = max(1, -(-n // how.bucket_rows)), max(1, -(-n_anchors // how.block_anchors))

    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", zeros))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Written once: the bounds of the ranges are sampled, and could differ if a task ran again.
    (rows.withColumn("length", length).repartitionByRange(buckets, "length", "id")
     .withColumn("bucket", F.spark_partition_id()).drop("length").write.parquet(f"{work}/buckets"))
    rows = spark.read.parquet(f"{work}/buckets")
    buckets = 1 + (rows.agg(F.max("bucket")).first()[0] or 0)
    chosen = rows.where("is_anchor").select(
        F.col("id").alias("anchor"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("anchor_block"))
    rows = rows.select("id", "label", "vector", "bucket")

    ship_package(spark)
    pair = "array<struct<found: bigint, score: bigint>>"
    first = _search(rows, chosen.withColumn("positives", F.lit(None).cast(pair)), buckets, blocks, how, True)
    _ranked(first, ["anchor"], how.positives).groupBy("anchor").agg(
        F.collect_list(F.struct("found", "score")).alias("positives")).write.parquet(f"{work}/positives")
    known = chosen.join(spark.read.parquet(f"{work}/positives"), "anchor")
    second = _search(rows, known, buckets, blocks, how, False)
    return _ranked(second, ["anchor", "positive"], how.negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
