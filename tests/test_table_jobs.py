"""Topic and table jobs over the sf0.01 tables against plain-Python versions."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from riverbed.plans import topic_jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    """The sf0.01 tables and the small tables with NULLs, repeated rows and keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def feed(tables_dir):
    return brute.table(tables_dir, "customer_feed")


@pytest.fixture(scope="module")
def books(tables_dir):
    return brute.table(tables_dir, "book_feed")


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_customer_topic_stamp_and_line_feed_stamp(spark, tables_dir, feed):
    got = bag(topic_jobs.customer_topic_stamp(spark, tables_dir, run_date="2026-03-31").collect())
    want = Counter(
        (p, o, *brute.customer(brute.text(v)), dt.date(2026, 3, 31))
        for p, o, v in zip(feed.partition, feed.offset, feed.value)
    )
    assert got == want
    lines = topic_jobs.line_feed_stamp(spark, tables_dir).collect()
    assert bag(tuple(r)[:3] for r in lines) == Counter(zip(feed.partition, feed.offset, (brute.text(v) for v in feed.value)))
    assert {r["current_dt"] for r in lines} == {brute.utc_today()}


def test_customer_offset_replay(spark, tables_dir, feed):
    starts = {0: 50, 1: -1, 3: -2, 5: 7}
    got = bag(topic_jobs.customer_offset_replay(spark, tables_dir, starts).collect())
    want = Counter()
    for k, v, p, o, ts in zip(feed.key, feed.value, feed.partition, feed.offset, feed.timestamp):
        s = starts.get(p, -2)
        if s == -1 or (s >= 0 and o < s):
            continue
        t = brute.text(v)
        want[(brute.text(k), t, p, o, brute.naive_utc(ts), *brute.customer(t))] += 1
    assert got == want


def test_book_topic_decode(spark, tables_dir, books):
    got = bag(topic_jobs.book_topic_decode(spark, tables_dir).collect())
    want = Counter((p, o, *brute.book(brute.text(v))) for p, o, v in zip(books.partition, books.offset, books.value))
    assert got == want


def test_customer_decode_quarantine(spark, tables_dir, feed):
    want = Counter()
    for p, o, v in zip(feed.partition, feed.offset, feed.value):
        t = brute.text(v)
        f, n = brute.csv_fields(t, 5)
        ok = t not in (None, "") and n == 5 and brute.plain_int(f[0]) is not None and (f[3] is None or brute.plain_int(f[3]) is not None)
        fields = brute.customer(t) if ok else (None,) * 5
        want[(p, o, "valid" if ok else "malformed", t, *fields)] += 1
    assert bag(topic_jobs.customer_decode_quarantine(spark, tables_dir).collect()) == want


def test_book_decode_quarantine(spark, tables_dir, books):
    want = Counter()
    for p, o, v in zip(books.partition, books.offset, books.value):
        t = brute.text(v)
        obj = brute.book_object(t)
        ok = obj is not None and all(
            obj.get(n) is None or (not isinstance(obj[n], bool) and isinstance(obj[n], (k,) if k is not float else (int, float)))
            for n, k in brute.BOOK
        )
        if ok and isinstance(obj.get("year_written"), int) and not -(2**63) <= obj["year_written"] < 2**63:
            ok = False
        want[(p, o, "valid" if ok else "malformed", t, *(brute.book(t) if ok else (None,) * 5))] += 1
    assert bag(topic_jobs.book_decode_quarantine(spark, tables_dir).collect()) == want


def test_deliveries_round_trip(spark, tables_dir, feed, books):
    customers = Counter(brute.customer(brute.text(v)) for v in feed.value)
    assert bag(topic_jobs.customer_topic_to_csv_files(spark, tables_dir).collect()) == customers
    assert bag(r[:5] for r in topic_jobs.customer_typed_to_store(spark, tables_dir).collect()) == customers
    assert bag(r[:5] for r in topic_jobs.customer_replay_to_store_once(spark, tables_dir).collect()) == customers
    formats = topic_jobs.decoded_customers_to_formats(spark, tables_dir).collect()
    for fmt in ("json", "orc", "parquet"):
        assert bag(tuple(r)[1:] for r in formats if r["format"] == fmt) == customers
    assert bag(topic_jobs.book_topic_to_csv_files(spark, tables_dir).collect()) == Counter(brute.book(brute.text(v)) for v in books.value)


def test_positional_fields_to_store(spark, tables_dir, feed):
    def pick(t):
        if t is None:
            return (None, None, None)
        parts = t.split(",")
        return tuple(parts[i] if i < len(parts) else None for i in (0, 1, 3))

    got = bag(r[:3] for r in topic_jobs.customer_fields_to_store(spark, tables_dir).collect())
    assert got == Counter(pick(brute.text(v)) for v in feed.value)


def test_json_topics(spark, tables_dir, feed):
    arrays = topic_jobs.customer_json_array_topic(spark, tables_dir).collect()
    want = Counter((brute.text(k), None if v is None else json.dumps(brute.text(v).split(","))) for k, v in zip(feed.key, feed.value))
    assert Counter((r["key"], None if r["value"] is None else json.dumps(json.loads(r["value"]))) for r in arrays) == want
    objects = topic_jobs.customer_json_object_topic(spark, tables_dir).collect()
    names = ("custid", "firstname", "lastname", "age", "profession")
    want = Counter(
        (brute.text(k), json.dumps({n: x for n, x in zip(names, brute.customer(brute.text(v))) if x is not None}))
        for k, v in zip(feed.key, feed.value)
    )
    assert Counter((r["key"], json.dumps(json.loads(r["value"]))) for r in objects) == want


def test_line_feed_fields_nonempty(spark, tables_dir, feed):
    want = Counter()
    for p, o, v in zip(feed.partition, feed.offset, feed.value):
        t = brute.text(v)
        if t is None:
            continue
        parts = t.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) == 5:
            want[(p, o, parts[0], parts[3], parts[4])] += 1
    assert bag(topic_jobs.line_feed_fields_nonempty(spark, tables_dir).collect()) == want


def test_number_head(spark, tables_dir, feed):
    ordered = sorted(zip(feed.partition, feed.offset, feed.value), key=lambda r: (r[0], r[1]))[:3]
    want = [(i + 1, p, o, brute.customer(brute.text(v))[3]) for i, (p, o, v) in enumerate(ordered)]
    assert [tuple(r) for r in topic_jobs.number_head(spark, tables_dir).orderBy("rank").collect()] == want


def test_customer_store_upsert(spark, tables_dir, feed):
    latest = {}
    for v, ts, p, o in zip(feed.value, feed.timestamp, feed.partition, feed.offset):
        c = brute.customer(brute.text(v))
        if c[0] is None:
            continue
        key = (brute.naive_utc(ts), p, o)
        if c[0] not in latest or key > latest[c[0]][0]:
            latest[c[0]] = (key, c)
    store = brute.table(tables_dir, "customer_store")
    best = {}
    for r in store.itertuples(index=False):
        row = tuple(None if (x is None or (isinstance(x, float) and x != x)) else x for x in (r.firstname, r.lastname, r.age, r.profession))
        row = (row[0], row[1], None if row[2] is None else int(row[2]), row[3])
        sort_key = (-int(r.batch), *[(x is not None, x) for x in row])
        if r.custid not in best or sort_key < best[r.custid][0]:
            best[r.custid] = (sort_key, row)
    want = {c: (*fields[1:], "feed") for c, (_, fields) in latest.items()}
    for c, (_, row) in best.items():
        want.setdefault(int(c), (*row, "store"))
    got = {r["custid"]: tuple(r)[1:] for r in topic_jobs.customer_store_upsert(spark, tables_dir).collect()}
    assert got == want
