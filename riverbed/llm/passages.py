"""Removal of passages that repeat across a corpus, found by sliding spans of sentences.

Runs of consecutive sentences that cover every long enough passage are hashed and joined with all
others.  Where a run occurs more than once, its first occurrence stays and the sentences of all
others go.  What makes a passage is its number of words: a single sentence is one if it is long enough.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_rows
from riverbed.llm.links import may_match
from riverbed.session import new_work_dir

# A sentence ends at closing punctuation before white space, or at a line feed; the white space
# after it belongs to it.
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|(?=\n)|\Z)\s*", re.DOTALL)


def sentence_bounds(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence, in characters."""
    return [m.span() for m in SENTENCE.finditer(text)]


def _shortest_runs(lengths: list[int], sentences: int, words: int) -> Iterator[tuple[int, int]]:
    """First and last place of the shortest run from each sentence, given the sentences' words."""
    end = held = 0
    for start, length in enumerate(lengths):
        while end < len(lengths) and (end - start < sentences or held < words):
            held += lengths[end]
            end += 1
        if end - start < sentences or held < words:
            return
        yield start, end - 1
        held -= length


def _hashed(said: list[list[str]], runs: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, bytes]]:
    for start, end in runs:
        run = " ".join(w for s in said[start:end + 1] for w in s)
        yield start, end, hashlib.blake2b(run.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _said(text: str) -> list[list[str]]:
    return [text[a:b].lower().split() for a, b in sentence_bounds(text)]


def sentence_runs(text: str, sentences: int, words: int) -> Iterator[tuple[int, int, bytes]]:
    """For each sentence, the shortest run from it of at least so many sentences and words.

    Yields the run's first and last sentence and a hash of its words in lower case.
    """
    said = _said(text)
    return _hashed(said, _shortest_runs([len(s) for s in said], sentences, words))


def covering_runs(text: str, sentences: int, words: int) -> Iterator[tuple[int, int, bytes]]:
    """The shortest runs from each sentence and up to each sentence, once each, as ``sentence_runs``.

    Those that lie in a passage cover all of it: near its end, where a run from a sentence would
    reach past the passage, the run up to its last sentence holds that sentence.
    """
    said = _said(text)
    lengths, last = [len(s) for s in said], len(said) - 1
    runs = set(_shortest_runs(lengths, sentences, words))
    runs.update((last - end, last - start) for start, end in _shortest_runs(lengths[::-1], sentences, words))
    return _hashed(said, sorted(runs))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sentences: int = 1, words: int = 25) -> DataFrame:
    """Find the sentences that lie in a later occurrence of a run seen before.

    Occurrences are ordered by document id, NULL first, then by place in the text.  Returns one row
    per document with such sentences: ``id`` and ``text_hash``, which together name the document,
    ``runs`` (first and last sentence of each repeated run) and ``sources`` (ids of the documents
    that keep the runs).  A repeated row is the same document, not a copy of itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *r) for i, text in enumerate(batch.column(2).to_pylist())
                     for r in covering_runs(text or "", sentences, words)]
            if found:
                rows, starts, ends, hashes = zip(*found)
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int32()),
                     pa.array(ends, pa.int32()), pa.array(hashes, pa.binary())],
                    names=["id", "text_hash", "start", "end", "run"])

    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-passages")
    narrow = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    map_rows(narrow, run, f"id {kind}, text_hash bigint, start int, end int, run binary").write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs").withColumn("at", F.struct("id", "text_hash", "start"))
    first = runs.groupBy("run").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last")
    first.drop("last").write.parquet(f"{work}/repeated")
    first = spark.read.parquet(f"{work}/repeated")
    later = may_match(runs, first, "run", bits=1 << 26).join(first, "run").where("at != first")
    return later.groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("runs"), F.collect_set("first.id").alias("sources"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sentences: int = 1, words: int = 25) -> DataFrame:
    """Cut every later occurrence of a repeated run of sentences out of its document.

    Returns the documents that changed: the id column, ``text`` (what is left, perhaps nothing),
    ``removed`` (the sentences cut out, in order) and ``sources`` (ids of the documents that keep
    them).  All other documents stay as they are.  NULL and empty texts have no sentences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = {i for r in runs for i in range(r["start"], r["end"] + 1)}
                bounds = sentence_bounds(text)
                kept = [text[a:b] for i, (a, b) in enumerate(bounds) if i not in gone]
                texts.append(text[:bounds[0][0]] + "".join(kept))
                removed.append([text[a:b] for i, (a, b) in enumerate(bounds) if i in gone])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.string())), batch.column(3)],
                names=["id", "text", "removed", "sources"])

    repeats = find_repeats(docs, id_col, text_col, sentences, words)
    rows = docs.select(F.col(id_col).alias("id_"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash_"))
    same = F.col("id_").eqNullSafe(F.col("id")) & (F.col("hash_") == F.col("text_hash"))
    hit = rows.join(repeats, same).select("id", "text", "runs", "sources")
    kind = hit.schema["id"].dataType.simpleString()
    out = map_rows(hit, run, f"id {kind}, text string, removed array<string>, sources array<{kind}>")
    return out.withColumnRenamed("id", id_col)
