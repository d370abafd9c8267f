"""Aggregates, compaction, ordering, sampling, slicing and topic replays on small rows."""

import datetime as dt
import random
from collections import Counter

from riverbed.operators import aggregates, compaction, ordering
from riverbed.sources.store import slice_of, slice_predicates
from riverbed.sources.topics import replay_predicate

NUMBERS = [10, 20, 30, 15, 26, 80]


def numbers(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos INT, x INT")


def test_number_stats_literal_list(spark):
    r = aggregates.number_stats(numbers(spark, NUMBERS), "x").first()
    assert (r["count"], r["total"], r["max_value"], r["min_value"]) == (6, 181.0, 80, 10)
    assert abs(r["mean"] - 181 / 6) < 1e-12


def test_number_stats_empty_and_null(spark):
    r = aggregates.number_stats(numbers(spark, [None, None]), "x").first()
    assert tuple(r) == (0, None, None, None, None)


def test_shift_keep_odd(spark):
    got = [r["value"] for r in aggregates.shift_keep_odd(numbers(spark, NUMBERS + [-8, None, 2147483647]), "x", keep=("pos",)).orderBy("pos").collect()]
    assert got == [15, 25, 35, 31, 85, -3]


def test_head_takes_first_in_order(spark):
    df = numbers(spark, NUMBERS)
    got = [tuple(r) for r in ordering.head(df, ["pos"], 3).collect()]
    assert got == [(1, 0, 10), (2, 1, 20), (3, 2, 30)]
    assert ordering.head(df, ["pos"], 10).count() == 6


def test_latest_by_key_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = rnd.choice([b"a", b"b", b"c", b"\xce\xa9", None])
        value = rnd.choice([b"v1", b"", None, b"v2,x"])
        part, off = rnd.randrange(3), rnd.randrange(50)
        rows.append((key, value, "t", part, off, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=off), 0))
    rows = [r for r in rows if sum(1 for s in rows if s[0] == r[0] and s[3:5] == r[3:5]) == 1 or r[1] is None]
    rows += rows[:5]  # exact copies
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    want = {}
    for k, v, _, p, o, ts, _ in rows:
        if k is None:
            continue
        if k not in want or (o, p) > want[k][0]:
            want[k] = ((o, p), v, ts)
    expected = {
        (k.decode(), v.decode(), p, o, ts) for k, ((o, p), v, ts) in want.items() if v is not None
    }
    got = {tuple(r) for r in compaction.latest_by_key(df).collect()}
    assert got == expected


def test_upsert_latest_prefers_feed_then_newest_store_batch(spark):
    feed = spark.createDataFrame(
        [
            (1, "A", "x", 30, "P", dt.datetime(2026, 3, 1, 10), 0, 5),
            (1, "B", "x", 31, "P", dt.datetime(2026, 3, 1, 11), 0, 3),
            (2, "C", "y", None, None, dt.datetime(2026, 3, 1, 9), 1, 1),
            (None, "N", "n", 1, "Q", dt.datetime(2026, 3, 2), 0, 9),
        ],
        "custid INT, firstname STRING, lastname STRING, age INT, profession STRING, timestamp TIMESTAMP, partition INT, offset BIGINT",
    )
    store = spark.createDataFrame(
        [
            (2, "old", "y", 1, "Z", 4),
            (3, "b", "s", 5, "Z", 1),
            (3, "a", "s", 6, "Z", 2),
            (3, None, "s", 7, "Z", 2),
            (3, "c", "s", 8, "Z", 2),
        ],
        "custid INT, firstname STRING, lastname STRING, age INT, profession STRING, batch BIGINT",
    )
    got = {tuple(r) for r in compaction.upsert_latest(feed, store).collect()}
    assert got == {
        (1, "B", "x", 31, "P", "feed"),
        (2, "C", "y", None, None, "feed"),
        (3, None, "s", 7, "Z", "store"),
    }


def test_batch_audit_brute_force(spark):
    rows = [(1, "a", None, 2), (1, "a", None, 2), (2, "b", "c", 2), (1, "a ", None, 2), (5, None, None, 3)]
    df = spark.createDataFrame(rows, "custid INT, firstname STRING, lastname STRING, batch BIGINT")
    got = {tuple(r) for r in aggregates.batch_audit(df).collect()}
    assert got == {(2, 4, 3, 1, 2), (3, 1, 1, 0, 1)}


def test_slices_cover_every_row_once(spark):
    ids = [None, -50, 0, 1, 7, 8, 49, 50, 99, 100, 1000]
    df = spark.createDataFrame([(i,) for i in ids], "custid INT")
    for k, lo, hi in [(8, 0, 100), (3, 10, 12), (1, 0, 100), (20, 5, 9)]:
        preds = slice_predicates("custid", k, lo, hi)
        hits = Counter()
        for p in preds:
            for r in df.where(p).collect():
                hits[r["custid"]] += 1
        assert sum(hits.values()) == len(ids) and all(v == 1 for v in hits.values())
        by_expr = df.select(slice_of("custid", k, lo, hi).alias("s")).collect()
        assert all(0 <= r["s"] < max(1, len(preds)) for r in by_expr)


def test_replay_predicate(spark):
    rows = [(p, o) for p in range(3) for o in range(5)]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT")
    got = {tuple(r) for r in df.where(replay_predicate({0: 3, 1: -1, 2: -2})).collect()}
    assert got == {(0, 3), (0, 4)} | {(2, o) for o in range(5)}


def test_global_rank_and_running_max_match_python(spark):
    from riverbed.operators.ordering import global_rank, running_max

    rnd = random.Random(11)
    rows = [(rnd.randrange(1000), f"n{i:05d}", rnd.choice([None, rnd.randrange(10**6)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "t INT, name STRING, v INT")
    ranked = {r["name"]: r["rank"] for r in global_rank(df, ["t", "name"], partitions=7).collect()}
    expected = {name: i + 1 for i, (_, name, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    assert ranked == expected
    keyed = spark.createDataFrame([(i, v) for i, (_, _, v) in enumerate(rows)], "k INT, v INT")
    got = {r["k"]: r["m"] for r in running_max(keyed, "k", "v", "m", partitions=5).collect()}
    best, want = None, {}
    for i, (_, _, v) in enumerate(rows):
        if v is not None:
            best = v if best is None else max(best, v)
        want[i] = best
    assert got == want
