"""Near-duplicate documents: consistent weighted samples of TF-IDF shingles, banded, then verified.

Documents with the same words in the same order are one text from the start, so a text that was
copied a million times is sampled and compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm import shingles as sh
from riverbed.llm.batches import map_rows
from riverbed.llm.links import components, may_match, placed, without
from riverbed.session import new_work_dir


@dataclass(frozen=True)
class NearCopies:
    """Least weighted Jaccard similarity of near copies, and how candidates are found.

    Two texts are candidates if all samples of some band agree: of pairs at a similarity of 0.8,
    12 bands of 4 samples miss one in 500; of pairs at 0.9, one in 40,000.
    """

    similarity: float = 0.8
    bands: int = 12
    rows: int = 4
    part_texts: int = 1500
    part_chars: int = 4_000_000


def word_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of each hash bucket of words, over all documents.

    The table has a fixed size, as words share 2^18 buckets; it weighs 1 for a word in every text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(sh.IDF_BUCKETS, np.int64), 0
        for batch in batches:
            seen += sh.bucket_counts([t or "" for t in batch.column(0).to_pylist()])
            texts += batch.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], texts))],
                                         names=["bucket", "n"])

    counts = map_rows(docs.select(text_col), run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # one row per bucket at most
    seen = np.zeros(sh.IDF_BUCKETS + 1)
    seen[found["bucket"]] = found["n"]  # -1, the last, counts the texts
    return (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)


def _sample(rows: DataFrame, idf: np.ndarray, how: NearCopies) -> DataFrame:
    """Per row: ``words``, a digest of its words, and ``bands``, hashes of its samples by band.

    Both are NULL for a text without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            words, counts = sh.word_hashes(texts)
            ends = np.cumsum(counts)
            digests = [hashlib.blake2b(words[end - n:end].tobytes(), digest_size=16).digest() if n else None
                       for end, n in zip(ends.tolist(), counts.tolist())]
            samples = sh.weighted_samples(sh.shingle(texts, idf), how.bands * how.rows).view(np.uint32)
            # The last bits are rounded away, as processors may differ in them.
            samples = ((samples.astype(np.uint64) + np.uint64(8)) >> np.uint64(4)).reshape(-1, how.bands, how.rows)
            bands = np.tile(np.arange(how.bands, dtype=np.uint64), (len(samples), 1))
            for k in range(how.rows):
                bands = sh.mix(bands * sh.GOLDEN + samples[:, :, k])
            sampled = iter(bands.view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()),
                 pa.array([next(sampled) if n else None for n in counts.tolist()], pa.list_(pa.int64()))],
                names=["row", "words", "bands"])

    kind = rows.schema["row"].dataType.simpleString()
    return map_rows(rows.select("row", "text"), run, f"row {kind}, words binary, bands array<bigint>")


def _verify(candidates: DataFrame, idf: np.ndarray, how: NearCopies) -> DataFrame:
    """Links (``a``, ``b``) between texts, named by ``words``, that share a ``band`` and are similar.

    A band's texts are compared with each other in one task; a band with too many texts is cut
    into parts, and every two parts meet in a task of their own.  Of the links found in a task,
    each text reports one, to the least text it is connected with there.
    """
    key = ["band", "left", "right"]

    def compare(rows: pd.DataFrame) -> pa.RecordBatch:
        texts, blocks, size = rows["text"].tolist(), [[]], 0
        for text in texts:
            if size > 1_000_000:
                blocks, size = [*blocks, []], 0
            blocks[-1].append(text)
            size += len(text)
        parts = [sh.shingle(block, idf) for block in blocks]
        joined = sh.Shingles(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("hashes", "times", "idf", "counts")))
        linked = sh.similarities(joined) >= how.similarity
        least = np.arange(len(texts))
        while True:
            nearer = np.where(linked, least, len(texts)).min(axis=1, initial=len(texts))
            nearer = np.minimum(nearer, least)
            if (nearer == least).all():
                break
            least = nearer[nearer]
        apart = np.flatnonzero(least != np.arange(len(texts)))
        names = rows["words"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(names[n], pa.binary()) for n in (apart, least[apart])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last group may go on in the next batch
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            new = (rows[key] != rows[key].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start > 1:
                    yield compare(rows.iloc[start:end])
            rest = rows.iloc[starts[-1]:]
        if rest is not None and len(rest) > 1:
            yield compare(rest)

    sizes = candidates.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
    parts = F.ceil(F.greatest(F.col("n") / how.part_texts, F.col("chars") / how.part_chars)).cast("int")
    # Written first, so that Spark can split a band of very many texts.
    spark, work = candidates.sparkSession, new_work_dir(candidates.sparkSession, "large-bands")
    sizes.select("band", parts.alias("parts")).where("parts > 1").write.parquet(work)
    rows = candidates.join(spark.read.parquet(work), "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("words"), F.col("parts")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.withColumn("part", part).withColumn("other", meets).select(
        "band", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "words", "text")
    return map_rows(rows.repartition(*key).sortWithinPartitions(*key), run, "a binary, b binary")


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     how: NearCopies = NearCopies()) -> DataFrame:
    """Group the rows of a table read from files by links between similar texts.

    Texts are compared as shingles of five words (letters and digits, in lower case) that weigh
    by TF-IDF.  Returns one row per input row: ``row`` (its identifier and place), ``first`` (the row
    of its group that stays: smallest identifier, NULL last) and ``group_size``.  Repeated
    rows are copies of each other; a NULL text, or one without words, is like no other.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-copies")
    rows, idf = placed(docs, id_col, text_col), word_weights(docs, text_col)
    _sample(rows, idf, how).write.parquet(f"{work}/samples")
    samples = spark.read.parquet(f"{work}/samples")

    texts = samples.where("words is not null").groupBy("words").agg(F.min(F.struct("row", "bands")).alias("one"))
    banded = texts.select("words", "one.row", F.explode("one.bands").alias("band"))
    # What is counted by group is written before it is joined, so that Spark can split large groups.
    banded.groupBy("band").count().where("count > 1").select("band").write.parquet(f"{work}/shared")
    banded.join(spark.read.parquet(f"{work}/shared"), "band").write.parquet(f"{work}/candidates")
    candidates = spark.read.parquet(f"{work}/candidates")
    whole = may_match(rows.select("row", "text"), candidates, "row").join(candidates, "row")
    links = _verify(whole.select("band", "words", "text"), idf, how)

    group = components(links).withColumnRenamed("node", "words")
    grouped = samples.select("row", "words").join(group, "words", "left").select(
        "row", F.coalesce("component", "words", F.to_binary(F.sha2(F.to_json("row"), 256), F.lit("hex"))).alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size"))
    firsts.write.parquet(f"{work}/groups")
    return grouped.join(spark.read.parquet(f"{work}/groups"), "group").select("row", "first", "group_size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     how: NearCopies = NearCopies()) -> DataFrame:
    """The table with one row of each group of near copies, its columns as they were."""
    return without(docs, id_col, text_col, find_near_copies(docs, id_col, text_col, how).where("row != first"))
