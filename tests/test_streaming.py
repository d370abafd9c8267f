"""Stream behaviour: output modes, restarts, sinks, watermarks and fan-out failures."""

import os

import pytest

from riverbed.operators import records
from riverbed.streaming.sinks import final_complete_output
from riverbed.streaming.sinks import batch_recorder, read_recorded

# Customer records made up for the test.
PILOT, NURSE, ACTOR, NO_PROF = "1,Ana,Ito,34,Pilot", "2,Bo,Lee,41,Nurse", "3,Cy,Ng,20,Actor", "4,Di,Oz,29,"


def emitted(spark, path):
    rows = read_recorded(spark, path).collect()
    out = {}
    for r in rows:
        out.setdefault(r["batch"], set()).add((r["profession"], r["count"]))
    return out


def test_complete_output_is_last_batch(spark, work):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "profession STRING, count BIGINT")
    batch_recorder(f"{work}/c")(df.where("count = 1"), 0)
    batch_recorder(f"{work}/c")(df.where("count = 2"), 1)
    batch_recorder(f"{work}/c")(df.where("count = 2"), 1)
    assert [tuple(r) for r in final_complete_output(spark, f"{work}/c").collect()] == [("a", 2)]
