"""Token counts per section of a document, from one encoding of the whole text.

The tokenizer sees each document once.  Its tokens are laid on the characters they came from, and
each token is counted for the section it lies in; a rule says where a token belongs that
crosses from one section into the next.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from riverbed.llm.batches import map_rows

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The tokens of a rank file, each with its id."""
    with open(ranks_file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def paragraph_starts(text: str) -> list[int]:
    """Character positions where a paragraph begins: the text's start, and after each line feed."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def attribute(token_bytes: np.ndarray, section_bytes: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, from the lengths of the tokens and of the sections in bytes.

    A token that lies in several sections counts for the ``first`` or the ``last`` of them, or for
    the one that holds ``most`` of its bytes, the earlier one of equals.
    """
    section_ends = np.cumsum(section_bytes)
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, ends - 1, side="right")
    owner = {"first": first, "last": last, "most": first.copy()}[rule]
    if rule == "most":
        for i in np.flatnonzero(first != last):
            edges = np.clip(section_ends[first[i]:last[i] + 1], starts[i], ends[i])
            owner[i] = first[i] + np.diff(edges, prepend=starts[i]).argmax()
    return np.bincount(owner, minlength=len(section_bytes))


def count_tokens(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, rule: str = "first",
                 sections: Callable[[str], list[int]] = paragraph_starts,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every section of every document.

    ``sections`` gives the character positions where a text's sections begin, 0 first; by default
    they are its paragraphs.  Returns one row per section: the id column, ``section`` (from 0),
    ``start`` and ``end`` (character positions) and ``n_tokens``.  A document's counts add up to the
    tokens of its whole text.  A NULL or empty text has one empty section without tokens; repeated
    rows are each counted; other columns are left out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            starts, ends, counts = [], [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                begin = np.array(sections(text))
                end = np.append(begin[1:], len(text))
                sizes = end - begin
                if not text.isascii():
                    sizes = np.array([len(text[a:b].encode()) for a, b in zip(begin.tolist(), end.tolist())])
                tokens = np.asarray(encoding.encode_ordinary(text), np.int64)
                starts.append(begin)
                ends.append(end)
                counts.append(attribute(lengths[tokens], sizes, rule))
            if counts:
                n = [len(c) for c in counts]
                section = np.concatenate([np.arange(k) for k in n])
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(n)), n)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(section, pa.int32()), *(pa.array(np.concatenate(c), pa.int64()) for c in (starts, ends, counts))],
                    names=["id", "section", "start", "end", "n_tokens"])

    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    out = map_rows(narrow, run, f"id {kind}, section int, start bigint, end bigint, n_tokens bigint")
    return out.withColumnRenamed("id", id_col)
