"""Main text of made-up pages, and the cut behind it against all labellings."""

from itertools import product

import numpy as np
import pytest

from riverbed.llm import main_text as mt

STORY = "The ferry left late because the fog was thick, and nobody on the pier minded."
PAGES = {
    "sections named": (
        f"""<html><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
        <article><header><h1>Fog &amp; ferries</h1></header><p>{STORY}<p>Short   one.<script>var x = "</p>";</script>
        <aside><p>{STORY}</aside><section class="comments"><article><p>{STORY}</article></section></article>
        <footer>&copy; {STORY}</footer>""",
        ["Fog & ferries", STORY, "Short one."]),
    "only class names": (
        f"""<div id="cookieNotice">We use cookies. {STORY}</div><div class="top-menu"><ul><li><a>One</a><li><a>Two</a></ul></div>
        <div class="post-content"><h2>Title</h2><div>{STORY}<br>{STORY}</div><ul><li>first</li><li>second</li></ul>
        <div class="ad">{STORY}</div><form><input><label>Mail</label></form></div><div class=sidebar>{STORY}</div>""",
        ["Title", f"{STORY} {STORY}", "first", "second"]),
    "plain text": ("just &lt;text&gt; &#233;", ["just <text> é"]),
    "form around all": (f"<form><main><p>{STORY}</main></form>", [STORY]),
    "cut short": (f"<article><p>{STORY}</p>end <a href='x", [STORY, "end"]),
    "menu alone": ("<nav><a href=/>Home</a></nav>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, lines = PAGES[name]
    assert mt.main_text(html or "").split("\n") == (lines or [""])


def test_table_keeps_every_row(spark):
    rows = [(i, None if i == 2 else f"u{i}", html) for i, (html, _) in enumerate(PAGES.values())] + [(None, "u", "x"), (0, "u0", "x")]
    rows.append((99, "long", "<article>" + f"<p>{STORY}" * 20_000))
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS id", "2 AS text")
    found = mt.extract_main_text(table)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id or -1, r.url or "", r.n_chars) for r in found.collect()) == sorted(
        (i or -1, url or "", len(mt.main_text(html or ""))) for i, url, html in rows)
    assert mt.extract_main_text(table.limit(0)).count() == 0


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(5)
    for _ in range(150):
        n = int(rng.integers(1, 9))
        scores = rng.integers(-6, 7, n).astype(float).tolist()
        edges = [(i, i + 1, 1.5) for i in range(n - 1)]
        edges += [(int(a), int(b), 2.0) for a, b in rng.integers(0, n, (n, 2)) if a != b]

        def cost(content):
            against = sum(abs(s) for s, c in zip(scores, content) if s and (s > 0) != c)
            return against + sum(w for a, b, w in edges if content[a] != content[b])
        assert cost(mt.minimum_cut(scores, edges)) == min(map(cost, product((False, True), repeat=n)))


def test_damaged_markup_takes_no_longer():
    for part in ("<a ", "<", "<p>", "<div><a>x", "</div>", "&", "<!--", "<p class='"):
        mt.main_text(part * 20_000)
