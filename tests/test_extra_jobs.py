"""Added ingestion jobs against brute-force versions over the sf0.01 tables."""

import csv
import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from riverbed.plans import topic_jobs
from riverbed.plans.reference import reference_sql
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    """The sf0.01 tables and the small tables with NULLs, repeated rows and keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_book_latest_from_feed(spark, tables_dir):
    assert_same(topic_jobs.book_latest_from_feed(spark, tables_dir), tables_dir, reference_sql("book_latest_from_feed"))


def book_outcome(v):
    if v is None:
        return "null_value"
    text = bytes(v).decode("utf-8")
    if text == "":
        return "empty_value"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object"
    if not isinstance(obj, dict):
        return "not_json_object"
    kinds = {"title": (str,), "author": (str,), "edition": (str,), "year_written": (int,), "price": (int, float)}
    for name, types in kinds.items():
        x = obj.get(name)
        if x is None:
            continue
        if isinstance(x, bool) or not isinstance(x, types):
            return "wrong_field_kind"
        if name == "year_written" and not -(2**63) <= x < 2**63:
            return "wrong_field_kind"
    return "valid"


def test_book_feed_validation_summary(spark, tables_dir):
    feed = pd.read_parquet(os.path.join(tables_dir, "book_feed.parquet"))
    want = Counter(book_outcome(v) for v in feed.value)
    got = {r["outcome"]: r["rows"] for r in topic_jobs.book_feed_validation_summary(spark, tables_dir).collect()}
    assert got == dict(want)


def test_store_latest_by_customer(spark, tables_dir):
    from riverbed.plans import store_jobs

    store = pd.read_parquet(os.path.join(tables_dir, "customer_store.parquet"))
    best = {}
    for r in store.itertuples(index=False):
        row = tuple(None if (x is None or (isinstance(x, float) and x != x)) else x for x in (r.firstname, r.lastname, r.age, r.profession))
        row = (row[0], row[1], None if row[2] is None else int(row[2]), row[3])
        key = (-int(r.batch), *[(x is not None, x) for x in row])
        if r.custid not in best or key < best[r.custid][0]:
            best[r.custid] = (key, (*row, int(r.batch)))
    got = {r["custid"]: tuple(r)[1:] for r in store_jobs.store_latest_by_customer(spark, tables_dir).collect()}
    assert got == {int(c): v for c, (_, v) in best.items()}
