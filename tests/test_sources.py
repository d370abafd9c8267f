"""Readers for directories, rate ticks, literal values and connector writes."""

import json
import os

from riverbed.operators import aggregates, ordering
from riverbed.sources.collection import from_values
from riverbed.sources.rate import read_rate_batches
from riverbed.streaming.sinks import connector_batch_writer, file_sink


def test_rate_batches_are_repeatable(spark, work):
    ticks = read_rate_batches(spark, rows_per_batch=5, start_ms=0, advance_ms=1000)
    q = file_sink(ticks, f"{work}/out", f"{work}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    values = sorted(r["value"] for r in spark.read.parquet(f"{work}/out").collect())
    assert values == list(range(len(values))) and len(values) % 5 == 0


def test_literal_values_keep_their_order(spark):
    df = from_values(spark, [10, 20, 30, 15, 26, 80])
    assert [r["x"] for r in ordering.head(df, ["pos"], 3).collect()] == [10, 20, 30]
    assert aggregates.number_stats(df, "x").first()["count"] == 6


def test_connector_batch_writer(spark, work):
    df = spark.createDataFrame([(1, "a")], "id INT, s STRING")
    write = connector_batch_writer("parquet", {"path": f"{work}/t"}, mode="append", batch_column="batch")
    write(df, 3)
    assert [tuple(r) for r in spark.read.parquet(f"{work}/t").collect()] == [(1, "a", 3)]
    assert os.path.isdir(f"{work}/t")
