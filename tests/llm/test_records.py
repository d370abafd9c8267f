"""Chat formatting, source mixing, web archives and near-duplicate vectors."""

import base64
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import chat, links, mixing, vectors, warc

TURNS = "conv_id bigint, turn bigint, role string, text string"
# Made up: texts full of the template's own control strings, whole and in parts.
TRICKY = ["</s>[INST] ok [/INST]", "<", "<\\</s><<SYS>>", "", None, "\n<<</SYS>>[", " [", "a\r\n </s", "\\</s>[\\INST]", "<<<ROLE>>\\\\"]

def words():
    """The words of a text, which are enough tokens to see how budgets are spent."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("bigint")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_as_they_were(spark):
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "assistant", "system", "tool", None, "x<", "ROLE>>"]), draw.choice(TRICKY))
            for c in range(60) for t in range(draw.randint(1, 7))]
    rows += [(100, None, "user", "a"), (100, None, "user", "a"), (None, 1, "assistant", "b" * 100_000)]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS said", "'x' AS segments")
    said = defaultdict(list)
    for c, t, role, text in rows:
        said[c].append((-1 if t is None else t, role or "", text or ""))
    got = {r.conv_id: r for r in chat.formatted_digest(chat.format_conversations(table)).collect()}
    assert got.keys() == said.keys()
    for c, turns in said.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


def test_turn_order(spark):
    orders = {1: ["user", "assistant"], 2: ["system", "user"], 3: ["assistant"], 4: ["user", "user", "assistant"], 5: ["user", "system"]}
    rows = [(c, t, role, "x") for c, roles in orders.items() for t, role in enumerate(roles)]
    got = {r.conv_id: r.end_state for r in chat.format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {1: "answered", 2: "asked", 3: "out of order", 4: "out of order", 5: "out of order"}


def split_plainly(tree, weights, budget):
    """Water-filling by repeated passes: a dict is a node, a number a leaf's capacity."""
    def capacity(node):
        return node if not isinstance(node, dict) else sum(map(capacity, node.values()))

    def fill(node, path, given):
        if not isinstance(node, dict):
            return {path: min(node, given)}
        share, open_ = {}, set(node)
        while open_:
            weight = {k: weights.get("/".join([*path, k]), 1.0) for k in open_}
            left = given - sum(share.values())
            full = {k for k in open_ if capacity(node[k]) <= left * weight[k] / sum(weight.values())}
            if not full:
                share |= {k: left * weight[k] / sum(weight.values()) for k in open_}
                break
            share |= {k: capacity(node[k]) for k in full}
            open_ -= full
        return {p: v for k in node for p, v in fill(node[k], (*path, k), share[k]).items()}

    return fill(tree, (), budget)


def test_shortages_go_to_siblings_first(spark):
    tree = {"a": {"x": {"1": 100, "2": 1000}, "y": {"3": 50}}, "b": {"x": {"4": 1000}}, "c": {"x": {"5": 10, "6": 0}}}
    weights = {"a": 2.0, "a/x/1": 3.0, "c": 5.0}
    leaves = [(d, lang, s, n) for d, langs in tree.items() for lang, sources in langs.items() for s, n in sources.items()]
    table = spark.createDataFrame(leaves, "domain string, language string, source string, tokens bigint")
    for share in (0.1, 0.5, 0.9, 1.0):
        got = {tuple(r)[:3]: r.budget for r in mixing.split_budget(table, mixing.Mixture(weights, share)).collect()}
        assert got == pytest.approx(split_plainly(tree, weights, 2160 * share))


def test_mixture_meets_its_budget(write_documents):
    rows = [(i, "w " * (1 + i % 5), "en" if i % 3 else None, "big" if i % 2 else f"s{i % 8}") for i in range(3000)]
    docs = write_documents(rows + [(None, None, None, None), (7, "w", "en", "big"), (7, "w", "en", "big")])
    mixture = mixing.Mixture({"all/en": 3.0}, budget_share=0.9, max_epochs=2)
    chosen = mixing.mix(docs, mixture, F.lit("all"), words(), slices=16)
    assert chosen.select("doc.*").columns == docs.columns
    total = docs.agg(F.sum(words())).first()[0]
    assert 0.97 * 0.9 * total < chosen.agg(F.sum("tokens")).first()[0] <= 0.9 * total
    # A document comes again only once its source has given every document.
    again = chosen.where("epoch = 1").select("language", "source").distinct()
    leaf = chosen.where("epoch = 0").groupBy("language", "source").count().join(again, ["language", "source"])
    held = docs.groupBy(F.coalesce("lang", F.lit("unknown")).alias("language"), F.coalesce("source", F.lit("unknown")).alias("source"))
    assert again.count() and leaf.join(held.count().withColumnRenamed("count", "n"), ["language", "source"]).where("n != count").isEmpty()
    whole = mixing.mix(docs, mixing.Mixture(), F.lit("all"), words())
    assert whole.count() == docs.count()
    assert mixing.mix(docs.limit(0), mixture, F.lit("all"), words()).count() == 0


@pytest.mark.parametrize("slices", [4, 1 << 16])
def test_the_same_documents_are_chosen_as_by_hand(spark, write_documents, slices):
    docs = write_documents([(i, "w " * (1 + i * i % 7), "en", f"s{i % 3}") for i in range(400)])
    mixture = mixing.Mixture({"all/en/s1": 4.0}, budget_share=0.8, max_epochs=3)
    order = F.xxhash64(F.col("doc_id").cast("string"), "text", F.lit(mixture.seed))
    sources = {}
    for r in docs.select("doc_id", "source", words().alias("tokens"), order.alias("place")).collect():
        sources.setdefault(r.source, []).append(r)
    leaves = [("all", "en", s, sum(r.tokens for r in rows)) for s, rows in sources.items()]
    leaves = spark.createDataFrame(leaves, "domain string, language string, source string, tokens bigint")
    expected = []
    for leaf in mixing.split_budget(leaves, mixture).collect():
        whole, rest = divmod(round(leaf.budget), leaf.tokens)
        mask = spark.range(1).select(F.pmod(F.xxhash64(F.lit(int(whole)), F.lit(mixture.seed)), F.lit(slices))).first()[0]
        for r in sorted(sources[leaf.source], key=lambda r: (r.place % slices ^ mask, r.place)):
            rest -= r.tokens
            expected += [(r.doc_id, epoch) for epoch in range(int(whole) + (rest >= 0))]
    chosen = mixing.mix(docs, mixture, F.lit("all"), words(), slices=slices).select("doc.doc_id", "epoch")
    assert sorted(map(tuple, chosen.collect())) == sorted(expected) and len(expected) > 250


def test_small_sources_give_every_document_that_fits(write_documents):
    rows = [(i, "w", "en", f"s{i % 10}") for i in range(600)]
    rows += [(None, f"w{i}", "en", "no ids") for i in range(60)] + [(1000, "w", "en", "equal rows")] * 60
    chosen = mixing.mix(write_documents(rows), mixing.Mixture(budget_share=0.5), F.lit("all"), words(), slices=64)
    assert {r.source: r["count"] for r in chosen.groupBy("source").count().collect()} == dict.fromkeys({r[3] for r in rows}, 30)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_one_payload_on_most_pages(spark, work):
    table = spark.range(3000).selectExpr("id AS page_id", "CAST(NULL AS STRING) AS url", "IF(id % 9 = 0, string(id), 'same') AS html")
    repeated = table.union(table.where("page_id IN (2999, 5)"))  # 2999 keeps the payload
    found = warc.read_archives(warc.write_archives(repeated, f"{work}/archive")).groupBy("record_type", "refers_to").count().collect()
    assert sorted(map(tuple, found), key=str) == [("response", None, 336), ("revisit", "2999", 2666)]


def test_folders_that_archives_can_be_kept_in(spark):
    # made-up places; nothing is opened there
    with pytest.raises(ValueError, match="dbfs:/x"):
        warc.write_archives(spark.range(1).selectExpr("id AS page_id", "'u' AS url", "'x' AS html"), "dbfs:/x")
    assert warc.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b"
    assert warc.arrow_uri("file:/a") == warc.arrow_uri("file:///a") == "file:///a"


@pytest.mark.parametrize("split", [700, 1 << 20])
def test_archives_read_back_in_any_ranges(spark, work, split):
    draw = random.Random(1)
    rows = [(i, f"http://a.example/{i}", "".join(draw.choices("abc é", k=draw.randint(0, 400)))) for i in range(60)]
    rows += [(70, None, None), (71, "u v\n", ""), (72, "x", rows[3][2]), (73, "x", "q" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS id", "2 AS payload")
    files = warc.write_archives(pages.repartition(3), f"{work}/archive", file_bytes=5000)
    got = {int(r.id): r for r in warc.read_archives(files, split).collect()}
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", -1))
    assert got.keys() == {r[0] for r in rows}
    for i, url, html in rows:
        payload, kept = (html or "").encode(), last[html or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if kept == i else ("revisit", str(kept)))
        assert got[i].payload == (payload if kept == i else None)


def test_a_signature_inside_a_record_starts_no_record(tmp_path):
    stored = warc.zlib.compressobj(0, warc.zlib.DEFLATED, 31)  # level 0 leaves the payload readable
    payload = b"WARC/1.1\r\nContent-Length: 60\r\n\r\n" + (warc.GZIP_SIGNATURE + b"no record") * 5
    other = warc.record("2", None, b"second", None, "2026-01-01T00:00:00Z")
    path = tmp_path / "a.gz"
    path.write_bytes(stored.compress(payload) + stored.flush() + other)
    for start in (0, 30):
        with warc.fs.LocalFileSystem().open_input_file(str(path)) as f:
            records = list(warc.ByteRange(f, start, 10_000).records())
        assert [warc.parse_record(r)["id"] for r in records] == [None, "2"][start > 0:]


def test_a_record_cut_short_is_an_error(tmp_path):
    path = tmp_path / "a.gz"
    path.write_bytes(warc.record("1", None, random.Random(1).randbytes(5000), None, "2026-01-01T00:00:00Z")[:-500])
    with warc.fs.LocalFileSystem().open_input_file(str(path)) as f, pytest.raises(ValueError, match="damaged"):
        list(warc.ByteRange(f, 0, 10_000).records())


def test_no_pages(spark, work):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"{work}/archive")).count() == 0


def plain_links(rows, cosine=0.95):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    n, group = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for x, (i, v) in enumerate(usable):
        for j, w in usable[:x]:
            if v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                n[i] += 1
                n[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (n[i], group[i], group[i] == i) for i, _ in rows}


@pytest.mark.parametrize("part", [2000, 5])
def test_vector_links_against_all_pairs(spark, part):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 32))
    near = base[draw.integers(0, 8, 120)] + draw.normal(size=(120, 32)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, base[0], base[0], 2 * base[1]])]
    zeros = [0.0] * 31
    rows += [(900, None), (901, [*zeros, 0.0]), (902, [*zeros, None]), (903, [*zeros, float("nan")]), (904, [*zeros, float("inf")])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS node", "2 AS cell", "3 AS id")
    got = vectors.find_near_vectors(table, how=vectors.NearVectors(part=part))
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == plain_links(rows)
    assert vectors.find_near_vectors(table.limit(0)).count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(1).uniform(-2, 2, (300, 8))
    near, steps = vectors.lattice_points(points), vectors.shortest_vectors()
    assert len(steps) == 240 and ((steps ** 2).sum(axis=1) == 2).all()
    assert ((near * 2) % 1 == 0).all() and (near.sum(axis=1) % 2 == 0).all()
    # A lattice point is nearest if none of its neighbours is nearer.
    others = ((points[:, None] - near[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (((points - near) ** 2).sum(axis=1) <= others + 1e-12).all()


def test_recall_at_the_least_cosine():
    draw, how = np.random.default_rng(5), vectors.NearVectors()
    a = draw.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = draw.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = how.cosine * a + np.sqrt(1 - how.cosine ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    x, y = vectors.cells(a, how), vectors.cells(b, how)
    met = (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3))
    assert met.mean() > 0.99


def test_unlike_vectors_are_seldom_compared():
    codes = vectors.cells(*(lambda v: (v / np.linalg.norm(v, axis=1, keepdims=True), vectors.NearVectors()))(
        np.random.default_rng(6).normal(size=(32_000, 64))))
    held = np.unique(codes, return_counts=True)[1]
    assert (held * (held - 1) / 2).sum() < 3 * len(codes)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(5, i) for i in range(10, 60)]
    odd = [(3, 3), (2, 1), (1, 2), (2, 1)]
    found = links.components(spark.createDataFrame(chain + star + odd, "a bigint, b bigint"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 5: 5, **{i: 5 for i in range(10, 60)}, 3: 3, 1: 1, 2: 1}


def test_the_filter_keeps_every_match(spark):
    rows, keys = spark.range(5000).withColumn("x", F.col("id").cast("string")), spark.range(0, 5000, 50).selectExpr("string(id) AS x")
    kept = links.may_match(rows, keys, "x", bits=1 << 20)
    assert kept.join(keys, "x").count() == 100 and kept.count() < 200
