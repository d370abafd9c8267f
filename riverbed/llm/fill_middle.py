"""Fill-in-the-middle training texts: documents cut twice and put together in another order.

Cuts fall between units: characters, words or lines.  Every code point has a class that says which
units begin there.  A wavelet matrix over the classes of a whole batch of texts answers how many
units begin before any position; both cuts of every text are found by bisection on those ranks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_rows

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# A code point's class is the sum of what begins there.
WORD, LINE = 1, 2
STARTS = {"character": (0, 1, 2, 3), "word": (WORD, WORD + LINE), "line": (LINE, WORD + LINE)}


@dataclass(frozen=True)
class FillMiddle:
    """How texts are cut and marked.

    ``cut_percent`` of the texts are cut, and ``suffix_first_percent`` of those begin with the suffix;
    ``seed`` and the document's id decide which, and where.
    """

    unit: str = "character"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    cut_percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1

    def __post_init__(self):
        if self.unit not in STARTS:
            raise ValueError(f"unit must be one of {tuple(STARTS)}")
        # Otherwise a mark could also appear where a text and a mark meet.
        overlap = any(b.startswith(a[i:]) or b in a[i:] for a in self.marks for b in self.marks for i in range(1, len(a)))
        if overlap or not all(self.marks) or any(self.marks.count(m) > 1 or n.startswith(m) and n != m
                                                 for m in self.marks for n in self.marks):
            raise ValueError("marks must differ, and none may hold another or begin with the end of one")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


class WaveletMatrix:
    """Counts how often a small symbol occurs before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for bit in reversed(range(bits)):
            is_one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.append(np.zeros(1, np.int64), np.cumsum(is_one)))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    def rank(self, symbol: int, before: np.ndarray) -> np.ndarray:
        start = np.zeros_like(before)
        for level, bit in enumerate(reversed(range(self.bits))):
            ones, zeros = self.ones[level], self.zeros[level]
            if symbol >> bit & 1:
                start, before = zeros + ones[start], zeros + ones[before]
            else:
                start, before = start - ones[start], before - ones[before]
        return before - start


@cache
def _blank() -> np.ndarray:
    """Which code points are white space."""
    return np.array([chr(c).isspace() for c in range(0x110000)])


def classes(texts: list[str]) -> np.ndarray:
    """The class of every code point of the texts, one text after the other."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    first = np.zeros(len(codes) + 1, bool)
    first[np.cumsum([0, *map(len, texts)])] = True
    first = first[:-1]
    blank = _blank()[codes]
    after_blank, after_feed = np.append(True, blank[:-1])[:len(codes)], np.append(True, codes[:-1] == 10)[:len(codes)]
    return (WORD * (~blank & (first | after_blank)) + LINE * (first | after_feed)).astype(np.uint8)


def cut(texts: list[str], draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text, and the code points before each of its cuts.

    A text of n units is cut after ``draw % (n + 1)`` of them, for each draw (columns).  What stands
    before the first unit belongs to it.
    """
    matrix = WaveletMatrix(classes(texts), 2)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = ends - [len(t) for t in texts]

    def begun(before: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, before) for c in STARTS[unit])

    held = begun(starts)
    units = begun(ends) - held
    cuts = np.sort(draws % (units + 1)[:, None], axis=1)
    places = []
    for after in cuts.T:
        # The last position before which no more than ``after`` units begin.
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = begun(middle) - held <= after
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        places.append(np.where(after > 0, low - starts, 0))
    return units, np.stack(places, axis=1)


def fill_middle(docs: DataFrame, how: FillMiddle = FillMiddle(), id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Turn every whole text into a training text whose middle comes last.

    Returns one row per input row: the id column, ``n_units``, ``form`` (``psm``: prefix, suffix, middle;
    ``spm``: suffix, prefix, middle; ``plain``: the text as it was), ``prefix_chars`` and ``middle_chars``
    (code points, NULL if plain) and ``output``.  Each part follows its mark.  A text that is empty or
    holds a mark stays plain.  A NULL text counts as empty and a NULL id as an empty string; repeated
    rows are cut alike; other columns are left out.
    """
    has_mark = re.compile("|".join(map(re.escape, how.marks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            h = np.stack([np.asarray(batch.column(i)) for i in range(2, 6)], axis=1)
            units, places = cut(texts, h[:, :2], how.unit)
            rows = []
            for text, (a, b), chance, order in zip(texts, places.tolist(), (h[:, 2] % 100).tolist(), (h[:, 3] % 100).tolist()):
                if not text or chance >= how.cut_percent or has_mark.search(text):
                    rows.append((PLAIN, None, None, text))
                    continue
                prefix, middle, suffix = how.prefix_mark + text[:a], how.middle_mark + text[a:b], how.suffix_mark + text[b:]
                suffix_first = order < how.suffix_first_percent
                rows.append((SUFFIX_FIRST if suffix_first else PREFIX_FIRST, a, b - a,
                             (suffix + prefix if suffix_first else prefix + suffix) + middle))
            form, prefix_chars, middle_chars, output = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(units, pa.int64()), pa.array(form, pa.string()), pa.array(prefix_chars, pa.int64()),
                 pa.array(middle_chars, pa.int64()), pa.array(output, pa.string())],
                names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i}") for i in range(4)]
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *draws)
    kind = narrow.schema["id"].dataType.simpleString()
    out = map_rows(narrow, run, f"id {kind}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return out.withColumnRenamed("id", id_col)


def restored(form: Column, output: Column, how: FillMiddle = FillMiddle()) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in how.marks))
    order = F.when(form == PREFIX_FIRST, F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    joined = F.concat(*(F.get(parts, F.get(order, F.lit(i))) for i in range(3)))
    return F.when(form == PLAIN, output).otherwise(joined)
