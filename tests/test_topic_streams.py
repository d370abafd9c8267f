"""Topic archives as streams: one-shot replays, restarts and replayed batches."""

import datetime as dt

from riverbed.plans import topic_jobs
from riverbed.sources.store import StoreTable
from riverbed.sources.topics import RECORD_DDL, TopicArchive, read_topic
from riverbed.streaming.sinks import read_recorded, table_batch_writer


def append_records(spark, path, rows):
    """Append topic records made up for the test to an archive folder."""
    records = [
        (k.encode() if k else None, v.encode() if v is not None else None, "customers", p, o, dt.datetime(2026, 3, 1, 0, 0, o), 0)
        for k, v, p, o in rows
    ]
    spark.createDataFrame(records, RECORD_DDL).coalesce(1).write.mode("append").parquet(path)


def test_replay_once_then_restart_adds_only_new_records(spark, work):
    archive = TopicArchive(f"{work}/topic")
    store = StoreTable(table="customers", path=f"{work}/table")
    append_records(spark, archive.path, [("1", "1,Ana,Ito,34,Pilot", 0, 0), ("2", "", 0, 1), (None, None, 1, 0)])
    topic_jobs.replay_to_store_once(spark, archive, store, f"{work}/ck")
    first = read_recorded(spark, store.path).collect()
    assert len(first) == 3 and {r["batch"] for r in first} == {0}
    topic_jobs.replay_to_store_once(spark, archive, store, f"{work}/ck")
    assert read_recorded(spark, store.path).count() == 3
    append_records(spark, archive.path, [("3", "3,Cy,Ng,20,Actor", 1, 1)])
    topic_jobs.replay_to_store_once(spark, archive, store, f"{work}/ck")
    rows = read_recorded(spark, store.path).collect()
    assert len(rows) == 4
    assert [(r["custid"], r["batch"]) for r in rows if r["batch"] == 1] == [(3, 1)]


def test_replayed_batch_replaces_its_rows(spark, work):
    write = table_batch_writer(StoreTable(table="t", path=f"{work}/t"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, s STRING")
    write(df, 0)
    write(df, 1)
    write(df.where("id = 1"), 1)
    got = sorted((r["id"], r["batch"]) for r in read_recorded(spark, f"{work}/t").collect())
    assert got == [(1, 0), (1, 1), (2, 0)]


def test_archive_stream_equals_batch_read(spark, work):
    archive = TopicArchive(f"{work}/topic")
    append_records(spark, archive.path, [("1", "x", 0, 0), ("1", "x", 0, 0), ("2", None, 2, 5)])
    stream_out = topic_jobs.customer_topic_decode_job(spark, archive, f"{work}/job")
    batch = read_topic(spark, archive)
    assert stream_out.count() == batch.count() == 3


def test_fan_out_outputs_agree(spark, work):
    from riverbed.streaming.sinks import latest_emitted

    archive = TopicArchive(f"{work}/topic")
    append_records(spark, archive.path, [("1", "1,A,B,3,Pilot", 0, 0), ("2", "2,C,D,4,", 0, 1), ("1", "1,A,B,3,Pilot", 0, 2)])
    complete = {tuple(r) for r in topic_jobs.fan_out_counts(spark, archive, f"{work}/fan").collect()}
    assert complete == {("Pilot", 2), (None, 1)}
    assert {tuple(r) for r in latest_emitted(spark, f"{work}/fan/update", ["profession"]).collect()} == complete
    assert spark.read.parquet(f"{work}/fan/rows").count() == 3


def test_kafka_adapter_asks_spark_for_its_kafka_source(spark):
    import json

    import pytest

    from riverbed.sources.topics import KafkaTopic, offsets_json

    assert json.loads(offsets_json("customers", {1: -2, 0: 50})) == {"customers": {"0": 50, "1": -2}}
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, KafkaTopic("customers", "localhost:9"), streaming=True, starting_offsets={0: 50}).schema


def test_limits_bound_each_micro_batch(spark, work):
    from riverbed.plans.topic_jobs import topic_to_store

    archive = TopicArchive(f"{work}/topic")
    for o in range(3):
        append_records(spark, archive.path, [(str(o), f"{o},A,B,3,Pilot", 0, o)])
    store = StoreTable(table="t", path=f"{work}/table")
    topic_to_store(
        spark, archive, topic_jobs.decode_customers, store, f"{work}/ck", limits={"max_files_per_trigger": 1}
    )
    batches = sorted((r["custid"], r["batch"]) for r in read_recorded(spark, store.path).collect())
    assert [b for _, b in batches] == [0, 1, 2] and [c for c, _ in batches] == [0, 1, 2]


def test_redelivered_messages_go_and_are_forgotten(spark, work):
    archive = TopicArchive(f"{work}/topic")

    def deliver(*offsets, within="1 hour", job="job"):
        append_records(spark, archive.path, [(str(o), f"{o},A,B,3,Pilot", 0, o) for o in offsets])
        return sorted(r.offset for r in topic_jobs.topic_once_job(spark, archive, f"{work}/{job}", within).collect())

    assert deliver(5, 6, 5) == [5, 6]
    assert deliver(6, 1) == [1, 5, 6]  # offset 1 is older than all others, but new
    assert deliver(5, 1, 7) == [1, 5, 6, 7]

    archive = TopicArchive(f"{work}/short")
    assert deliver(1, 1, 2, within="0 seconds", job="short") == [1, 2]
    assert deliver(3, within="0 seconds", job="short") == [1, 2, 3]
    # Spark has dropped the first two from its state by now, so a copy passes as documented.
    assert deliver(1, within="0 seconds", job="short") == [1, 1, 2, 3]
