"""Near-duplicate vectors, found with cells of the E8 lattice and verified by cosine.

Each table projects the vectors twice to eight dimensions at random.  A cell is a pair of lattice points,
one of each projection: the nearest ones, or a closest neighbour in place of either or both.
Vectors that meet in a cell are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_rows
from riverbed.llm.links import components
from riverbed.llm.shingles import GOLDEN, mix
from riverbed.session import new_work_dir


@dataclass(frozen=True)
class NearVectors:
    """Least cosine of a link, and the lattice tables that find candidates.

    ``cell`` is the size of a lattice cell for vectors of length one: larger cells miss fewer links
    and make more comparisons.  Five tables with two neighbours find 99.6 % of pairs whose cosine is
    just 0.95, and more of closer ones.  Comparisons of unlike vectors grow with the table: at 32,000
    random vectors each is compared with 2.4 others.  Far larger tables need smaller cells and more tables.
    """

    cosine: float = 0.95
    cell: float = 1.5
    tables: int = 5
    neighbours: int = 2
    seed: int = 7
    part: int = 2000


def shortest_vectors() -> np.ndarray:
    """The 240 lattice points nearest to the origin."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.vstack([whole, halves])


def _even_points(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8: whole coordinates or halves, with an even sum."""
    whole, half = _even_points(points), _even_points(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(unit: np.ndarray, how: NearVectors) -> np.ndarray:
    """Hashes of the cells each vector of length one is filed under: (vector, table, cell)."""
    rng = np.random.default_rng(how.seed)
    steps, out = shortest_vectors(), []
    for table in range(how.tables):
        halves = []
        for _ in range(2):
            points = unit @ rng.normal(size=(unit.shape[1], 8)) / how.cell + rng.uniform(0, 2, 8)
            home = lattice_points(points)
            nearest = np.argpartition((home - points) @ steps.T, how.neighbours, axis=1)[:, :how.neighbours]
            near = np.concatenate([home[:, None], home[:, None] + steps[nearest]], axis=1)
            codes = np.full(near.shape[:2], 2 * table + len(halves) + 1, np.uint64)
            for k in range(8):
                codes = mix(codes * GOLDEN + (2 * near[:, :, k]).astype(np.int64).view(np.uint64))
            halves.append(codes)
        pairs = mix(halves[0][:, :, None] * GOLDEN + halves[1][:, None, :])
        out.append(pairs.reshape(len(unit), -1).view(np.int64))
    return np.stack(out, axis=1)


def _to_matrix(packed: pa.Array | list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1)


def find_links(vectors: DataFrame, how: NearVectors) -> DataFrame:
    """Links among distinct vectors (``node``, ``n`` copies, ``vector``).

    Returns, for each cell part a node has links in, ``node``, ``links`` (copies of the vectors it
    is linked with, each pair counted in one cell only) and ``least`` (the least node it is
    connected with there).  Pairs themselves are never listed.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column(2)
                vectors = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = cells(vectors, how)
                filed = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * codes[0].size, pa.int32()), codes.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([v.tobytes() for v in vectors]),
                     pa.array([c.tobytes() for c in codes]), filed],
                    names=["node", "n", "vector", "cells", "filed"])

    def first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first cell, by table and then by hash, that two vectors share."""
        out = np.zeros(len(a), np.int64)
        for table in range(a.shape[1] - 1, -1, -1):
            same = (a[:, table, :, None] == b[:, table, None, :]).any(axis=2)
            shared = np.where(same, a[:, table], np.iinfo(np.int64).max).min(axis=1)
            out = np.where(same.any(axis=1), shared, out)
        return out

    def compare(rows: pd.DataFrame) -> pa.RecordBatch:
        """Compare all rows with the later rows of their group, at growing distance."""
        group = rows.groupby(["cell", "left", "right"], sort=False).ngroup().to_numpy()
        cell, part, node, n = (rows[c].to_numpy() for c in ("cell", "part", "node", "n"))
        across = (rows["left"] != rows["right"]).to_numpy()
        vectors, codes = _to_matrix(rows["vector"], "<f8"), _to_matrix(rows["cells"], "<i8")
        codes = codes.reshape(len(rows), how.tables, -1)
        links, least = np.zeros(len(rows), np.int64), node.copy()
        found = []
        for gap in range(1, len(rows)):
            a = np.flatnonzero(group[gap:] == group[:-gap])
            if not len(a):
                break
            a = a[~across[a] | (part[a] != part[a + gap])]
            a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + gap]) >= how.cosine]
            if len(a):
                b = a + gap
                first = first_meeting(codes[a], codes[b]) == cell[a]
                links[a[first]] += n[b[first]]
                links[b[first]] += n[a[first]]
                found.append((a, b))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            before = None
            while before is None or (before != least).any():
                before = least.copy()
                np.minimum.at(least, a, before[b])
                np.minimum.at(least, b, before[a])
        told = np.flatnonzero((links > 0) | (least != node))
        return pa.RecordBatch.from_arrays([pa.array(x[told]) for x in (node, links, least)], names=["node", "links", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rest = ["cell", "left", "right"], None  # the last group may go on in the next batch
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = (rows[key] == rows[key].iloc[-1]).all(axis=1).to_numpy()
            rest = rows[last]
            if not last.all():
                yield compare(rows[~last].reset_index(drop=True))
        if rest is not None:
            yield compare(rest.reset_index(drop=True))

    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "near-vectors")
    schema = "node bigint, n bigint, vector binary, cells binary, filed array<bigint>"
    map_rows(vectors, file, schema).write.parquet(f"{work}/coded")
    coded = spark.read.parquet(f"{work}/coded")
    filed = coded.select("node", F.explode("filed").alias("cell"))
    # A cell with too many vectors is cut into parts; every two parts meet in a group of their own.
    # Written first, so that Spark can split a cell of very many vectors.
    sizes = filed.groupBy("cell").count().where("count > 1")
    sizes.select("cell", F.ceil(F.col("count") / how.part).cast("int").alias("parts")).write.parquet(f"{work}/shared")
    met = filed.join(spark.read.parquet(f"{work}/shared"), "cell")
    rows = met.join(coded.drop("filed"), "node").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "cell", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        "part", "node", "n", "vector", "cells")
    rows = rows.repartition("cell", "left", "right").sortWithinPartitions("cell", "left", "right")
    return map_rows(rows, run, "node bigint, links bigint, least bigint", rows=4096)


def find_near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      how: NearVectors = NearVectors()) -> DataFrame:
    """Count the near copies of every vector, and group vectors that links connect.

    Returns one row per input row: the id column, ``n_links`` (other rows whose cosine is at least
    ``how.cosine``), ``component_id`` (the least id that links lead to, its own included) and
    ``kept`` (whether that is its own).  A vector that is NULL, all zeros, or holds a NULL or
    an infinite or undefined number has no links.  Equal vectors, and so repeated rows, are linked.
    All vectors must have the same length.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    rows = table.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json(F.struct("vector")), 256)))
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("n"), F.any_value("vector").alias("vector"))
    work = new_work_dir(table.sparkSession, "vector-links")
    distinct.write.parquet(f"{work}/distinct")
    distinct = table.sparkSession.read.parquet(f"{work}/distinct")
    find_links(distinct.select("node", "n", "vector"), how).write.parquet(f"{work}/links")
    links = table.sparkSession.read.parquet(f"{work}/links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = distinct.select("same", "node", "n").join(counts, "node", "left").join(groups, "node", "left")
    out = rows.select("id", "same").join(known, "same", "left")
    component = F.coalesce("component", "node", "id")
    return out.select(F.col("id").alias(id_col),
                      F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
