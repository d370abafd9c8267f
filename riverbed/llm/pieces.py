"""SentencePiece encoding and decoding that segments each distinct marked word once.

SentencePiece writes a space as the marker U+2581 and puts one marker before the text.  When no
piece of the model holds a marker after another character, no piece crosses from one marked word
into the next, so a text's ids are the ids of its marked words, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import limit_batches, map_rows, ship_package

MARK = "▁"
# A marked word keeps all markers before it but the first, which the encoder adds itself.
BETWEEN_WORDS = re.compile("(?<=[^ ]) ")


class WordTable:
    """Ids and decoded text of each distinct marked word met so far."""

    def __init__(self, model: bytes, max_chars: int = 4_000_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("the model has pieces that cross from one word into the next")
        self.max_chars = max_chars
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, str] = {}
        self.chars = 0

    def split(self, text: str) -> list[str]:
        """Marked words of a text; none for an empty one."""
        if not text:
            return []
        text = text.replace(MARK, " ")
        return BETWEEN_WORDS.split(text) if "  " in text or text[0] == " " else text.split(" ")

    def add(self, words: Iterable[str]) -> None:
        new = list(words)
        lone_mark = [self.model.piece_to_id(MARK)]
        coded = [ids if word else lone_mark for word, ids in zip(new, self.model.encode(new, num_threads=1))]
        self.ids.update(zip(new, (np.asarray(ids, "<u4").tobytes() for ids in coded)))
        self.text.update(zip(new, self.model.decode(coded, num_threads=1)))
        self.chars += sum(map(len, new))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Packed ids with begin and end marks, and the decoded text, for each text."""
        if self.chars > self.max_chars:
            self.clear()
        split = [self.split(t) for t in texts]
        self.add(set().union(*split) - self.ids.keys())
        begin, end = (np.asarray([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        for words in split:
            ids = b"".join(map(self.ids.__getitem__, words))
            yield begin + ids + end, " ".join(map(self.text.__getitem__, words))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text whole, then decode its ids.

    Returns one row per input row: the id column, ``n_tokens`` (begin and end marks included),
    ``token_ids`` (little-endian unsigned 32-bit integers, as training loaders map them) and
    ``decoded``.  A NULL text counts as empty and has the two marks alone; a NULL id stays NULL;
    repeated rows are each encoded; other columns are left out.

    Every task keeps its own table of marked words, of bounded size, instead of one shuffled
    table: a join by position would send every word of the corpus over the network.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            rows = list(table.encode([t or "" for t in batch.column(1).to_pylist()]))
            ids = [r[0] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                names=["id", "n_tokens", "token_ids", "decoded"])

    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    out = map_rows(narrow, run, f"id {kind}, n_tokens bigint, token_ids binary, decoded string")
    return out.withColumnRenamed("id", id_col)


def token_count(spark: SparkSession, text: Column, model_file: str, max_words: int = 1_000_000) -> Column:
    """The number of SentencePiece ids of a text, begin and end marks left out; 0 if it is NULL or empty."""
    with open(model_file, "rb") as f:
        model = f.read()
    ship_package(spark)
    limit_batches(spark)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, known = WordTable(model), {"": 1}  # a lone marker
        for batch in batches:
            split = [table.split(t or "") for t in batch.to_pylist()]
            if len(known) > max_words:
                known = {"": 1}
            new = list(set().union(*split) - known.keys())
            known.update(zip(new, map(len, table.model.encode(new, num_threads=1))))
            yield pa.array([sum(map(known.__getitem__, words)) for words in split], pa.int64())

    return count(text)
