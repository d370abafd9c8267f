"""Word shingles of texts with TF-IDF weights, and their consistent weighted samples.

All functions work on whole batches of texts at once: arrays hold the words or shingles of one text
after the other, beside an array that says how many each text has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

WORDS = 5
IDF_BUCKETS = 1 << 18
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _letters() -> np.ndarray:
    """Which code points belong to words."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


@cache
def _powers() -> np.ndarray:
    return np.cumprod(np.full(4096, GOLDEN))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text (letters and digits, in lower case), and their number."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _letters()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    spelled = codes[inside].astype(np.uint64) * _powers()[place % len(_powers())]
    return mix(np.add.reduceat(spelled, first)), counts


def bucket_counts(texts: list[str]) -> np.ndarray:
    """In how many of the texts a word of each hash bucket occurs."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    seen = np.unique(text * IDF_BUCKETS + (words % np.uint64(IDF_BUCKETS)).astype(np.int64))
    return np.bincount(seen % IDF_BUCKETS, minlength=IDF_BUCKETS)


@dataclass
class Shingles:
    """The distinct shingles of several texts, sorted within each text.

    ``times`` says how often a shingle occurs in its text, ``idf`` what one occurrence weighs, and
    ``counts`` how many shingles each text has.
    """

    hashes: np.ndarray
    times: np.ndarray
    idf: np.ndarray
    counts: np.ndarray


def shingle(texts: list[str], idf: np.ndarray) -> Shingles:
    """Distinct shingles of five words; a shorter text with words is one shingle.

    One occurrence of a shingle weighs the mean ``idf`` of its words' hash buckets.
    """
    words, counts = word_hashes(texts)
    padded = np.where(counts > 0, np.maximum(counts, WORDS), 0)
    if (padded != counts).any():  # fill up short texts
        full = np.zeros(padded.sum(), np.uint64)
        first, at = np.cumsum(padded) - padded, np.cumsum(counts) - counts
        full[np.arange(len(words)) + np.repeat(first - at, counts)] = words
        words = full
    text = np.repeat(np.arange(len(texts)), padded)
    n = max(0, len(words) - WORDS + 1)
    weights = idf[(words % np.uint64(IDF_BUCKETS)).astype(np.int64)]
    hashes, weight = np.zeros(n, np.uint64), np.zeros(n)
    for k in range(WORDS):
        hashes += words[k:n + k] * _powers()[k]
        weight += weights[k:n + k]
    within = text[:n] == text[WORDS - 1:]
    hashes, weight, text = mix(hashes[within]), weight[within] / WORDS, text[:n][within]
    # One sort by text and shingle: the text's number takes the place of the hash's top bits.
    bits = np.uint64(max(1, int(len(texts) - 1).bit_length()))
    keys = (text.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] + np.uint64(1)))
    times = np.diff(new, append=len(keys))
    kept = order[new]
    return Shingles(hashes[kept], times, weight[kept], np.bincount(text[kept], minlength=len(texts)))


def weighted_samples(shingles: Shingles, size: int) -> np.ndarray:
    """Improved consistent weighted sampling: ``size`` samples (columns) per text with shingles.

    Two texts agree in a sample with a probability that is their weighted Jaccard similarity.  A
    sample is named by the least log value of Ioffe's scheme, which stands for a shingle and its
    quantised weight.
    """
    full = shingles.counts[shingles.counts > 0]
    starts = np.cumsum(full) - full
    out = np.empty((len(full), size), np.float32)
    total = len(shingles.hashes)
    values = np.empty(total, np.float32)
    logs = np.log(shingles.times * shingles.idf).astype(np.float32)
    low, unit = np.uint64((1 << 13) - 1), np.float32(2.0 ** -13)
    for k in range(size):
        salt = np.uint64((k + 1) * int(GOLDEN) & (1 << 64) - 1)
        for at in range(0, total, BLOCK):
            part = slice(at, at + BLOCK)
            bits = mix(shingles.hashes[part] ^ salt)
            u = [((bits >> np.uint64(13 * i) & low).astype(np.float32) + np.float32(0.5)) * unit for i in range(4)]
            beta = (bits >> np.uint64(52)).astype(np.float32) * np.float32(2.0 ** -12)
            r = -np.log(u[0] * u[1])  # Gamma(2, 1), as is c
            log_c = np.log(-np.log(u[2] * u[3]))
            t = np.floor(logs[part] / r + beta)
            values[part] = log_c - r * (t - beta + 1)
        out[:, k] = np.minimum.reduceat(values, starts)
    return out


def similarities(shingles: Shingles) -> np.ndarray:
    """Weighted Jaccard similarity of every two texts."""
    size = len(shingles.counts)
    text = np.repeat(np.arange(size), shingles.counts)
    total = np.bincount(text, shingles.times * shingles.idf, size)
    # A shingle that occurs n times stands for n features, so that a product of matrices sums the
    # lesser of two weights.  Features of one text alone add nothing to it.
    nth = np.arange(shingles.times.sum()) - np.repeat(np.cumsum(shingles.times) - shingles.times, shingles.times)
    features = np.repeat(shingles.hashes, shingles.times) + mix(nth.astype(np.uint64))
    _, column, met = np.unique(features, return_inverse=True, return_counts=True)
    shared = met[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    table = np.zeros((size, column.max(initial=-1) + 1), np.float32)
    table[np.repeat(text, shingles.times)[shared], column] = np.sqrt(np.repeat(shingles.idf, shingles.times)[shared])
    common = table.astype(np.float32) @ table.T
    return common / np.maximum(total[:, None] + total - common, 1e-9)
