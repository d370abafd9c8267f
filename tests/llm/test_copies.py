"""Exact and near copies of documents against plain groupings."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from riverbed.llm import exact, near, shingles

ODD = [(None, "a b"), (None, None), (3, ""), (4, None), (5, "a  b"), (6, "a\n\tb"), (7, "A b"), (7, "a b"),
       (8, "\u00a0"), (9, " "), (9, " "), (10, "x" * 200_000), (11, "x" * 200_000), (12, "x" * 199_999 + "y")]


def groups(found):
    return sorted((r.id or 0, r.first or 0, r.group_size, r.kept) for r in found.selectExpr(
        "row.id", "first.id AS first", "group_size", "row = first AS kept").collect())


def expected(rows):
    same = defaultdict(list)
    for i, text in rows:
        same[re.sub(r"[ \t-\r]+", " ", text or "")].append(i)
    out = []
    for ids in same.values():
        ids.sort(key=lambda i: (i is None, i or 0))
        out += [(i or 0, ids[0] or 0, len(ids), n == 0) for n, i in enumerate(ids)]
    return sorted(out)


def test_exact_copies_of_odd_rows(write_documents):
    assert groups(exact.find_copies(write_documents(ODD))) == expected(ODD)


def test_texts_that_share_a_digest_are_told_apart(write_documents):
    rows = ODD + [(i, f"text {i % 40}") for i in range(100, 200)]
    weak = exact.find_copies(write_documents(rows), digest=lambda text: F.substring(exact.text_digest(text), 1, 1))
    assert groups(weak) == expected(rows)


def test_dropping_exact_copies_keeps_the_columns(write_documents):
    docs = write_documents(ODD)
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({r[1] for r in expected(ODD)})


def test_state_continues_where_it_stopped(spark, work):
    rows = spark.range(6).selectExpr("CAST(id % 4 AS STRING) AS digest", "id AS row")
    for part in (0, 1):
        rows.where(f"id div 3 = {part}").drop("id").write.mode("append").parquet(f"{work}/prints")
        stream = spark.readStream.schema("digest string, row bigint").parquet(f"{work}/prints")
        state = exact.remember_digests(stream, f"{work}/state")
    assert sorted(map(tuple, state.collect())) == [("0", 0, 2), ("1", 1, 2), ("2", 2, 1), ("3", 3, 1)]


def edited(text, every, by):
    words = text.split()
    words[::every] = [by] * len(words[::every])
    return " ".join(words)


def test_near_copies_against_all_pairs(write_documents, prose):
    texts = [prose(i) for i in range(30)]
    texts += [edited(texts[i % 10], every, f"new{i}") for i, every in enumerate([60, 60, 70, 80, 90, 25, 12, 6] * 4)]
    texts += [texts[0].upper(), texts[0].replace(" ", "  "), None, None, "", "?!", "one", "one", "One two", "b " * 9000]
    docs = write_documents([(i, t) for i, t in enumerate(texts)])
    found = {r.id: r.first for r in near.find_near_copies(docs).selectExpr("row.id", "first.id AS first").collect()}

    idf = near.word_weights(docs)
    parts = [shingles.shingle([t or ""], idf) for t in texts]
    weights = [dict(zip(p.hashes.tolist(), (p.times * p.idf).tolist())) for p in parts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            x, y = weights[a], weights[b]
            both = sum(min(x[k], y[k]) for k in x.keys() & y.keys())
            if both and both / (sum(x.values()) + sum(y.values()) - both) >= 0.8:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert found == dict(enumerate(group))
    assert len(set(group)) < len(texts) - 10  # the edits do make near copies


def test_a_band_in_parts_finds_the_same_groups(write_documents, prose):
    base = prose(1, sentences=30)
    docs = write_documents([(i, edited(base, 400, f"w{i}") + f" end{i}") for i in range(40)])
    whole = near.find_near_copies(docs).selectExpr("row.id", "first.id")
    parts = near.find_near_copies(docs, how=near.NearCopies(part_texts=7)).selectExpr("row.id", "first.id")
    assert sorted(whole.collect()) == sorted(parts.collect())
    assert {r[1] for r in parts.collect()} == {0}


def test_near_copies_keep_one_row_of_repeated_rows(write_documents, prose):
    docs = write_documents([(1, prose(1))] * 3 + [(None, prose(1)), (2, None), (3, None)])
    left = near.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3]


def test_empty_tables(write_documents):
    docs = write_documents([])
    assert exact.drop_copies(docs).count() == 0
    assert near.drop_near_copies(docs).count() == 0


def test_samples_agree_as_often_as_texts_are_similar(prose):
    text = prose(5, sentences=40)
    other = edited(text, 30, "changed")
    both = shingles.shingle([text, other], (1 + shingles.np.arange(shingles.IDF_BUCKETS) % 7).astype("f4"))
    similarity = shingles.similarities(both)[0, 1]
    samples = shingles.weighted_samples(both, 2000)
    assert abs((samples[0] == samples[1]).mean() - similarity) < 0.04
