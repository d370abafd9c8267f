"""Keyed tables, several outputs from one read, and the message archive, against plain versions."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riverbed.plans import table_jobs as tj
from riverbed.sources.topics import RECORD_DDL, TopicArchive
from riverbed.streaming import keyed_table
from riverbed.streaming.archive import MessageArchive
from riverbed.streaming.keyed_table import KeyedTable
from tests import brute


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def messages(tables_dir, name="customer_feed"):
    """(topic, partition, offset) of every message of a topic with its time, key and value."""
    rows = brute.table(tables_dir, name)
    return {(t, p, o): (brute.naive_utc(at), brute.text(k), brute.text(v)) for t, p, o, at, k, v in zip(
        rows.topic, rows.partition, rows.offset, rows.timestamp, rows.key, rows.value)}


# ---------------------------------------------------------------- keyed table


def changed(spark, rows):
    return spark.createDataFrame(rows, "id INT, a STRING, n INT, deleted BOOLEAN")


def test_merges_equal_a_dictionary(spark, work):
    table, held, draw = KeyedTable(f"{work}/t", "id", "id INT, a STRING, n INT", 5), {}, random.Random(2)
    for label in range(6):
        keys = draw.sample(range(40), 12)
        rows = [(k, draw.choice(["x", None]), draw.choice([1, None]), draw.random() < 0.3) for k in keys]
        before = dict(held)
        for k, a, n, gone in rows:
            held.pop(k, None)
            if not gone:
                held[k] = (a, n)
        table.merge(changed(spark, rows), label)
        table.merge(changed(spark, [(k, "again", 9, False) for k in keys]), label)  # merged before
        assert sorted(map(repr, map(tuple, table.read(spark).collect()))) == sorted(repr((k, *v)) for k, v in held.items())
        report = table.merged(spark)[-1]
        assert report == {
            "label": label, "rows": len(held), "inserted": sum(k in held and k not in before for k in keys),
            "deleted": sum(k in before and k not in held for k in keys),
            "updated": sum(k in held and k in before and held[k] != before[k] for k in keys),
            "unchanged": sum(held.get(k) == before.get(k) for k in keys)}


def test_one_change_rewrites_one_bucket_and_a_crash_leaves_the_table(spark, work, monkeypatch):
    table = KeyedTable(f"{work}/t", "id", "id INT, a STRING, n INT", 8)
    assert table.read(spark).count() == 0
    table.merge(changed(spark, [(i, "x", i, False) for i in range(100)]), 0)
    files = set(table.read(spark).inputFiles())
    table.merge(changed(spark, [(7, "y", 7, False)]), 1)
    assert len(files - set(table.read(spark).inputFiles())) == 1

    def crash(*_):
        raise OSError("gone")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(keyed_table, "publish", crash)
        table.merge(changed(spark, [(i, "lost", 0, False) for i in range(50)]), 2)
    assert table.read(spark).where("a = 'lost'").count() == 0
    table.merge(changed(spark, [(i, "found", 0, False) for i in range(50)]), 2)
    assert Counter(r.a for r in table.read(spark).collect()) == {"found": 50, "x": 50}


def test_an_older_change_does_not_replace_a_newer_row(spark, work):
    table = KeyedTable(f"{work}/t", "id", "id INT, a STRING, n INT", 2)
    write = keyed_table.keyed_table_writer(table, ["n"])
    for batch, rows in enumerate([[(1, "a", 5), (1, "b", 4), (2, "c", 1)], [(1, "old", 3), (2, "new", 2), (None, "no", 9)]]):
        write(spark.createDataFrame(rows, "id INT, a STRING, n INT"), batch)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a", 5), (2, "new", 2)]


def test_daily_merges_of_the_customer_topic(spark, any_dir):
    table = {}
    store = brute.table(any_dir, "customer_store").astype(object)
    store = store.where(store.notna(), None)
    for r in store.itertuples():
        fields = (r.firstname, r.lastname, None if r.age is None else int(r.age), r.profession)
        rank = (-r.batch, *((x is not None, x.encode() if isinstance(x, str) else x or 0) for x in fields))
        if r.custid not in table or rank < table[r.custid][0]:
            table[r.custid] = (rank, fields)
    table = {k: v[1] for k, v in table.items()}
    days = defaultdict(dict)
    for (_, p, o), (at, key, value) in sorted(messages(any_dir).items(), key=lambda m: (m[1][0], m[0])):
        custid, *fields = brute.customer(value) if value is not None else (brute.plain_int(key),)
        if custid is not None:
            days[at.date()][custid] = tuple(fields) or None
    expected = []
    for day, changes in sorted(days.items()):
        n = Counter()
        for k, new in changes.items():
            old = table.pop(k, None)
            n["updated" if old and new and old != new else "inserted" if new and not old else "deleted" if old and not new
              else "unchanged"] += 1
            if new:
                table[k] = new
        expected.append((day, n["inserted"], n["updated"], n["deleted"], n["unchanged"], len(table)))
    assert sorted(map(tuple, tj.customer_table_merge(spark, any_dir).collect())) == expected


# ---------------------------------------------------------------- outputs from one read


def expected_ingest(rows):
    """What the four outputs hold per partition: messages, first and last offset."""
    places, latest = defaultdict(set), {}
    for (_, p, o), (at, _, value) in rows.items():
        fields, n = brute.csv_fields(value, 5)
        valid = value and n == 5 and brute.plain_int(fields[0]) is not None and (
            fields[3] is None or brute.plain_int(fields[3]) is not None)
        for output in ("clean", "professions") if valid else ("quarantine",):
            places[output, p].add(o)
        if valid:
            custid = brute.plain_int(fields[0])
            latest[custid] = max(latest.get(custid, (dt.datetime.min, 0, 0)), (at, p, o))
    for _, p, o in latest.values():
        places["latest", p].add(o)
    return sorted((output, p, len(offsets), min(offsets), max(offsets)) for (output, p), offsets in places.items())


def test_ingest_of_the_customer_topic(spark, any_dir):
    assert sorted(map(tuple, tj.customer_topic_ingest(spark, any_dir).collect())) == expected_ingest(messages(any_dir))


@pytest.mark.parametrize("failing", ["latest", "professions"])
def test_a_failure_between_outputs_doubles_and_loses_nothing(spark, work, odd_dir, monkeypatch, failing):
    feed = spark.read.parquet(f"{odd_dir}/customer_feed.parquet")
    for start in range(3):  # the last files repeat messages of the first
        feed.where(F.pmod("offset", F.lit(3)) == start).unionByName(feed.where("offset < 9")).coalesce(1).write.mode(
            "append").parquet(f"{work}/topic")
    name = {"latest": "keyed_table_writer", "professions": "batch_recorder"}[failing]
    whole = getattr(tj, name)

    def broken(*args):
        write = whole(*args)

        def fail(rows, batch_id):
            write(rows, batch_id)
            if batch_id == 1:
                raise OSError("output down")
        return fail

    job = (spark, TopicArchive(f"{work}/topic"), f"{work}/job", {"max_files_per_trigger": 1})
    with monkeypatch.context() as m, pytest.raises(Exception, match="output down"):
        m.setattr(tj, name, broken)
        tj.start_customer_ingest(*job)
    tj.start_customer_ingest(*job)
    assert sorted(map(tuple, tj.ingest_report(spark, f"{work}/job").collect())) == expected_ingest(messages(odd_dir))


# ---------------------------------------------------------------- archive


def test_archive_holds_each_message_once(spark, any_dir):
    known = {}
    for name in ("customer_feed", "book_feed", "book_updates"):
        known |= messages(any_dir, name)
    found = tj.topic_archive_build(spark, any_dir).collect()
    assert len(found) == len(known)
    assert {(r.topic, r.partition, r.offset): (r.timestamp, r.key, r.value) for r in found} == known


def test_archive_goes_on_after_merges_and_replays_open_few_files(spark, work):
    def land(first, last):
        rows = spark.range(first, last, 1, 1).selectExpr(
            "CAST(NULL AS BINARY) AS key", "CAST(CAST(id AS STRING) AS BINARY) AS value", "'t' AS topic", "CAST(id % 2 AS INT) AS partition",
            "id AS offset", "timestamp_seconds(id) AS timestamp", "0 AS timestampType")
        rows.write.mode("append").parquet(f"{work}/topic")

    archive = MessageArchive(f"{work}/archive", small_parts=2)
    for first, last in ((0, 100), (100, 200), (50, 150), (200, 300), (0, 310)):  # some are delivered again
        land(first, last)
        tj.archive_topics(spark, [TopicArchive(f"{work}/topic")], archive, f"{work}/checkpoint", {"max_files_per_trigger": 1})
    assert sorted(r.offset for r in archive.read(spark).collect()) == list(range(310))
    assert sum(r.messages for r in archive.files(spark).collect()) == 310

    replay = archive.read(spark, {"t": {0: 305, 1: 301}})
    assert sorted(r.offset for r in replay.collect()) == [301, 303, 305, 306, 307, 308, 309]
    assert len(replay.inputFiles()) < len(archive.read(spark).inputFiles())
    before = archive.read(spark).inputFiles()
    archive.compact(spark)
    assert len(archive.read(spark).inputFiles()) == 1 < len(before)
    assert archive.read(spark).count() == 310
    assert archive.read(spark, {"other": {0: 1}}).count() == 0
    assert archive.read(spark).schema == spark.createDataFrame([], RECORD_DDL).schema
