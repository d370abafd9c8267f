"""Fill-in-the-middle texts against a plain version and exact round trips."""

import hashlib
import re

import numpy as np
import pytest

from riverbed.llm import fill_middle as fm

TEXTS = [None, "", "a", "two words", "  leading, and \n\n lines\nend\n", "é\U0001f600漢字 x", "has <S> in it", "ends with <S",
         "\n", "   ", "x" * 300_000, *(f"word{i} <P and\tmore {i * 'é'}" for i in range(80))]


def unit_starts(text, unit):
    pattern = {"character": r"(?s).", "word": r"\S+", "line": r"[^\n]*\n|[^\n]+"}[unit]
    return [m.start() for m in re.finditer(pattern, text)]


def plainly(doc_id, text, how):
    """The cut of one text, done by listing its units."""
    text = text or ""
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    starts = unit_starts(text, how.unit)
    n = len(starts)
    if not text or any(m in text for m in how.marks) or h[2] % 100 >= how.cut_percent:
        return n, "plain", None, None, text
    a, b = (0 if k == 0 else [*starts, len(text)][k] for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    parts = [how.prefix_mark + text[:a], how.suffix_mark + text[b:]]
    spm = h[3] % 100 < how.suffix_first_percent
    return n, "spm" if spm else "psm", a, b - a, "".join(parts[::-1] if spm else parts) + how.middle_mark + text[a:b]


@pytest.mark.parametrize("unit", fm.STARTS)
def test_cuts_equal_a_plain_version_and_texts_come_back(write_documents, unit):
    how = fm.FillMiddle(unit=unit, seed=4)
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (7, "repeated"), (7, "repeated")]
    made = fm.fill_middle(write_documents(rows), how)
    made = made.withColumn("back", fm.restored(made.form, made.output, how)).collect()
    found = sorted(((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made), key=repr)
    assert found == sorted(((i, *plainly(i, t, how)) for i, t in rows), key=repr)
    assert sorted(r.back for r in made) == sorted(t or "" for _, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_empty_table(write_documents):
    assert fm.fill_middle(write_documents([])).count() == 0


def test_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 8, 500)
    matrix, at = fm.WaveletMatrix(symbols, 3), np.arange(501)
    for symbol in range(8):
        assert matrix.rank(symbol, at).tolist() == [0, *np.cumsum(symbols == symbol)]


def test_marks_that_could_be_confused_are_refused():
    for marks in [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "a", "b"), ("abc", "b", "x"), ("ab", "abc", "x")]:
        with pytest.raises(ValueError):
            fm.FillMiddle("character", *marks)
