"""Language identification with unigram pieces, summed over all segmentations of each word.

Every language gets a probability for each piece of a fixed public vocabulary.  The probability
of a word is the sum, over all ways to cut it into pieces, of the product of the pieces'
probabilities; the forward algorithm finds that sum without listing the ways.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_rows

MARK = "▁"
WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    words = WORD.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    # Fractions, superscripts and the like count as word characters but are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of a matrix of code points."""
    h = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        h = h * HASH_BASE + column
    return h


def _code_points(words: list[str], width: int) -> np.ndarray:
    padded = "".join(w.ljust(width, "\0") for w in words)
    flat = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4")
    return flat.reshape(len(words), width).astype(np.uint64)


@dataclass
class PieceModel:
    """Probabilities of the vocabulary's pieces in each language.

    ``probs`` has a row per piece and, last, the row of a letter that is no piece.
    """

    languages: list[str]
    pieces: list[str]
    probs: np.ndarray

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(self.pieces):
            by_length.setdefault(len(piece), []).append(i)
        # Per length: an index of piece hashes, and the probabilities in its order with a
        # last row, which position -1 selects, for "not a piece".
        self.tables = {}
        for length, rows in by_length.items():
            hashes = _hash(_code_points([self.pieces[i] for i in rows], length))
            absent = self.probs[-1:] if length == 1 else np.zeros((1, len(self.languages)))
            self.tables[length] = (pd.Index(hashes), np.vstack([self.probs[rows], absent]))

    def word_scores(self, words: list[str], cells: int = 1 << 14) -> np.ndarray:
        """Log probability of each word (rows) in each language (columns).

        Words of similar length are scored together, as many as fill ``cells`` places for characters.
        """
        scores = np.empty((len(words), len(self.languages)))
        lengths = np.array([len(w) + 1 for w in words])
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(words):
            # The longest word of a block sets its width.
            fits = np.arange(1, len(words) - at + 1) * lengths[order[at:]] <= cells
            end = at + max(1, int(fits.sum()))
            scores[order[at:end]] = self._forward([MARK + words[i] for i in order[at:end]])
            at = end
        return scores

    def _forward(self, words: list[str], cells: int = 1 << 12) -> np.ndarray:
        lengths = np.array([len(w) for w in words])
        codes = _code_points(words, int(lengths.max())).T
        width, n = codes.shape
        k, longest = len(self.languages), self.longest
        prefixes = np.zeros((width + 1, n), np.uint64)  # hash of the first characters
        for i in range(width):
            prefixes[i + 1] = prefixes[i] * HASH_BASE + codes[i]
        powers = np.cumprod(np.full(longest, HASH_BASE))
        # Sums over all segmentations of the first characters, scaled; the last ``longest`` are kept.
        sums = np.zeros((longest, n, k))
        sums[-1] = 1
        log_scale, out = np.zeros((n, k)), np.zeros((n, k))
        step = max(1, cells // n)
        for start in range(0, width, step):
            ends = np.arange(start + 1, min(width, start + step) + 1)
            chances = np.zeros((len(ends), longest, n, k))  # of the pieces of each length that end there
            for length, (index, probs) in self.tables.items():
                if length > ends[-1]:
                    continue
                hashes = prefixes[ends] - prefixes[np.maximum(ends - length, 0)] * powers[length - 1]
                found = index.get_indexer(hashes.ravel()).reshape(hashes.shape)
                found[ends < length] = -1
                chances[:, longest - length] = probs[found]
            sums = np.concatenate([sums, np.zeros((len(ends), n, k))])
            for i, end in enumerate(ends.tolist()):
                first = max(0, longest - end)  # no piece is longer than what was read
                total = np.einsum("lnk,lnk->nk", sums[i + first:i + longest], chances[i, first:])
                sums[i + longest] = total
                ended = lengths == end
                if ended.any():
                    out[ended] = np.log(total[ended]) + log_scale[ended]
                if end % 16 == 0:  # keep long words away from zero
                    sums[i + 1:i + longest + 1] /= total
                    log_scale += np.log(total)
            sums = sums[-longest:]
        return out

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """Log probability of the words of each text; zeros where a text has no letter."""
        words = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in words])
        out = np.zeros((len(texts), len(self.languages)))
        if counts.sum():
            codes, distinct = pd.factorize(np.array([w for ws in words for w in ws], object))
            scores = self.word_scores(list(distinct))[codes]
            full = counts > 0
            out[full] = np.add.reduceat(scores, (np.cumsum(counts) - counts)[full])
        return out


def fit_pieces(labelled: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang",
               per_language: int = 2000, seed: int = 7) -> PieceModel:
    """Learn piece probabilities from a sample of about ``per_language`` distinct texts of each language.

    The vocabulary is that of a SentencePiece model; a language's probabilities are the shares
    of the pieces in the segmented words of its sample, each count raised by a tenth.  Rows with
    a NULL label or text teach nothing; without any other, no language is learned.  At most one row
    per language and piece reaches the driver.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = tokenizer.get_piece_size()
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    texts = rows.select("lang", F.xxhash64("text").alias("text_hash")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return PieceModel([], [MARK], np.zeros((2, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                codes, distinct = pd.factorize(np.array([w for t in texts for w in words_of(t)], object))
                times = np.bincount(codes, minlength=len(distinct))
                ids = sp.encode(list(distinct), num_threads=1)
                flat = np.array([i for w in ids for i in w], np.int64)
                n = np.bincount(flat, np.repeat(times, [len(w) for w in ids]), size).astype(np.int64)
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])],
                    names=["lang", "piece", "n"])

    # Copies of a text are drawn together; one of them teaches.
    sample = rows.where(drawn < share[F.col("lang")]).distinct()
    sampled = map_rows(sample, count_pieces, "lang string, piece bigint, n bigint")
    seen = sampled.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts)
    table = np.full((size, len(languages)), 0.1)
    table[seen["piece"], seen["lang"].map(languages.index).astype(int)] += seen["n"].astype(float)
    normal = [i for i in range(size)
              if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i))]
    other = np.ones(size, bool)
    other[normal] = False
    total = table.sum(axis=0)
    # A letter outside the vocabulary is as likely as the bytes that spelled such letters.
    absent = table[other].sum(axis=0) / other.sum()
    return PieceModel(languages, [tokenizer.id_to_piece(i) for i in normal], np.vstack([table[normal], absent]) / total)


def identify(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id column, ``lang_pred`` (a learned language, or ``und``
    where the text is NULL or has no letter) and ``score``, the language's share of the
    probability of the text's words, equal prior weights assumed (0 for ``und``).  Ties go to the
    language that sorts first.  If no language was learned, texts with letters have a NULL
    ``lang_pred``.  Other columns are neither read nor returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            if not model.languages:
                names = [None if words_of(t) else UNDETERMINED for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(np.zeros(len(texts)))],
                    names=["id", "lang_pred", "score"])
                continue
            logs = model.text_scores(texts)
            best = logs.argmax(axis=1)
            top = logs[np.arange(len(logs)), best]
            share = 1 / np.exp(logs - top[:, None]).sum(axis=1)
            lettered = top < 0
            names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(lettered, share, 0.0))],
                names=["id", "lang_pred", "score"])

    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return map_rows(narrow, run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id", remainder: int = 2) -> Column:
    """A quarter of the documents, by checksum of the id, that models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == remainder
