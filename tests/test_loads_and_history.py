"""History, reconciliation, routing, schema drift and load-once jobs against plain-Python versions."""

import csv
import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from riverbed.operators import history
from riverbed.plans import topic_jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    """The sf0.01 tables and the small tables with NULLs, repeated rows and keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def customers_in_order(tables_dir):
    """(place, decoded record) of every customer message with an id, in topic order."""
    feed = brute.table(tables_dir, "customer_feed")
    rows = [((brute.naive_utc(t), p, o), brute.customer(brute.text(v)))
            for t, p, o, v in zip(feed.timestamp, feed.partition, feed.offset, feed.value)]
    return sorted((r for r in rows if r[1][0] is not None), key=lambda r: r[0])


def expected_versions(rows):
    out = defaultdict(list)
    for (time, *_), (custid, *state) in rows:
        if not out[custid] or out[custid][-1][0] != state:
            out[custid].append((state, time))
    return Counter(
        (custid, n + 1, *state, start, known[n + 1][1] if n + 1 < len(known) else None)
        for custid, known in out.items() for n, (state, start) in enumerate(known))


def got_versions(df):
    return Counter((*r[:6], brute.naive_utc(r[6]), brute.naive_utc(r[7])) for r in utc_rows(df, "valid_from", "valid_to"))


def utc_rows(df, *times):
    """Rows with their timestamps as UTC text, whatever zone Python runs in."""
    return [tuple(r) for r in df.select(*(df[c].cast("string") if c in times else df[c] for c in df.columns)).collect()]


def test_customer_history(spark, tables_dir):
    assert got_versions(topic_jobs.customer_history(spark, tables_dir)) == expected_versions(customers_in_order(tables_dir))


def test_versions_across_time_slices(spark):
    """States that last over several hours, return to earlier values, or change twice at one time."""
    start = dt.datetime(2026, 3, 1, 8)
    states = ["a", "a", "b", "b", "b", None, None, "a", "a", "c", "a"]
    minutes = [0, 70, 80, 90, 200, 210, 400, 400, 700, 700, 701]
    rows = [((start + dt.timedelta(minutes=m), 0, i), (k, s, "x", 1, None))
            for k in (1, 2) for i, (m, s) in enumerate(zip(minutes[k - 1:], states[k - 1:]))]
    ddl = "timestamp string, partition int, offset bigint, custid int, firstname string, lastname string, age int, profession string"
    df = spark.createDataFrame([(str(at[0]), *at[1:], *r) for at, r in rows], ddl)
    df = df.withColumn("timestamp", df.timestamp.cast("timestamp"))
    assert got_versions(history.versions(df)) == expected_versions(rows)
    assert history.versions(df.where("custid is null")).count() == 0


def test_customer_store_reconcile(spark, tables_dir):
    topic = {r[0]: r[1:] for _, r in customers_in_order(tables_dir)}
    store = {}
    table = brute.table(tables_dir, "customer_store").astype(object)
    for r in table.where(table.notna(), None).itertuples(index=False):
        row = (r.firstname, r.lastname, None if r.age is None else int(r.age), r.profession)
        rank = (-r.batch, [(x is not None, x) for x in row])
        if r.custid not in store or rank < store[r.custid][0]:
            store[r.custid] = rank, row
    want = {}
    for custid in topic.keys() | store.keys():
        if custid not in store:
            want[custid] = "not_in_store", []
        elif custid not in topic:
            want[custid] = "not_in_topic", []
        else:
            names = ("firstname", "lastname", "age", "profession")
            fields = [n for n, a, b in zip(names, topic[custid], store[custid][1]) if a != b]
            if fields:
                want[custid] = "differs", fields
    got = topic_jobs.customer_store_reconcile(spark, tables_dir).collect()
    assert {r["custid"]: (r["status"], r["fields"]) for r in got} == want
    assert len(got) == len(want)


def test_customer_topic_route(spark, tables_dir):
    feed = brute.table(tables_dir, "customer_feed")
    want = Counter()
    for r in feed.itertuples(index=False):
        value = brute.text(r.value)
        fields, n = brute.csv_fields(value, 5)
        valid = bool(value) and n == 5 and brute.plain_int(fields[0]) is not None
        valid = valid and (fields[3] is None or brute.plain_int(fields[3]) is not None)
        headers = (("source_topic", r.topic), ("source_partition", str(r.partition)), ("source_offset", str(r.offset)))
        want["customers-valid" if valid else "customers-rejected", r.partition, brute.text(r.key), value, headers] += 1
    got = topic_jobs.customer_topic_route(spark, tables_dir).collect()
    assert Counter((*r[:4], tuple(map(tuple, r["headers"]))) for r in got) == want


class Number(str):
    """A JSON number as it was written."""


def json_type(x):
    if isinstance(x, Number):
        return "integer" if re.fullmatch("-?[0-9]+", x) else "decimal"
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}[type(x)]


def parsed(text):
    try:
        found = json.loads(text or "", parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def expected_drift(messages, sample):
    types = defaultdict(set)
    for text in sample:
        for k, v in parsed(text).items():
            types[k].add(json_type(v))
    counts = Counter()
    for topic, text in messages:
        found = parsed(text)
        if found is not None:
            has = {k: json_type(v) for k, v in found.items()}
            counts.update((topic, *pair) for pair in ({k: "missing" for k in types} | has).items())

    def expected(field, t):
        return field in types and (t in {"null", "missing"} | types[field] or t == "integer" and "decimal" in types[field])

    return {key: (n, expected(*key[1:])) for key, n in counts.items()}


def got_drift(df):
    return {(r["topic"], r["field"], r["json_type"]): (r["messages"], r["expected"]) for r in df.collect()}


def test_book_schema_drift(spark, tables_dir):
    messages = pd.concat([brute.table(tables_dir, "book_feed"), brute.table(tables_dir, "book_updates")])
    samples = brute.table(tables_dir, "sample_files")
    want = expected_drift(zip(messages.topic, messages.value.map(brute.text)), samples.value[samples.name == "book_sample.json"])
    assert got_drift(topic_jobs.book_schema_drift(spark, tables_dir)) == want


def test_schema_drift_tells_numbers_by_how_they_are_written(spark):
    sample = ['{"a": 1.5, "b": 1, "it\'s": "x"}', '{"b": null}']
    texts = ['{"a": 5.0}', '{"a": 1e2, "b": 5.0}', '{"a": 123456789012345678901234567890, "b": -3}', '{"B": [1], "c": {"a": 1}}',
             '{"a": "7", "b": true}', "{}", "[1]", '{"a": 1} x', "", None, '{"it\'s": "12"}']
    df = spark.createDataFrame([("t", x) for x in texts], "topic string, value string")
    lines = spark.createDataFrame([(x,) for x in sample], "value string")
    assert got_drift(topic_jobs.schema_drift(df, lines)) == expected_drift([("t", x) for x in texts], sample)


def txn(value):
    """(txnid, amount) of a valid transaction line, else None."""
    fields = next(csv.reader([value]))
    if len(fields) != 8 or brute.plain_int(fields[0], 64) is None:
        return None
    try:
        dt.datetime.strptime(fields[1], "%Y-%m-%dT%H:%M:%SZ" if "T" in fields[1] else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fields[2]):
        return None
    return int(fields[0]), Decimal(fields[2]).quantize(Decimal("0.01"), ROUND_HALF_UP)


def expected_load(lines):
    counts, seen = defaultdict(lambda: [0, 0, 0, None]), set()
    for _, name, _, value in sorted(lines):
        row = counts[name]
        found = txn(value) if value else None
        if not value:
            continue
        if found is None:
            row[2] += 1
        elif found[0] in seen:
            row[1] += 1
        else:
            seen.add(found[0])
            row[0] += 1
            row[3] = (row[3] or 0) + found[1]
    return {name: tuple(row) for name, row in counts.items()}, seen
