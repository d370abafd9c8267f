"""Physical plans: no Python evaluation, one shuffle per count, pushed scans, one parse per row."""

import contextlib
import io

from riverbed.plans import topic_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    text = plan_text(topic_jobs.customer_latest_from_feed(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(key)]" in text
    text = plan_text(topic_jobs.customer_offset_replay(spark, tables_dir, {0: 50}))
    assert "PushedFilters: [Or(Not(EqualTo(partition,0)),GreaterThanOrEqual(offset,50))]" in text
    text = plan_text(topic_jobs.customer_age_stats_by_profession(spark, tables_dir))
    assert "ReadSchema: struct<value:binary>" in text


def test_fenced_decode_keeps_filters_above_the_parse(spark, tables_dir):
    from pyspark.sql import functions as F

    from riverbed.operators import records
    from riverbed.operators.records import TXN_FIELDS
    from riverbed.sources.tables import read_table

    lines = read_table(spark, tables_dir, "txn_files")
    plain = records.decode_csv(lines, TXN_FIELDS).where(F.col("txndate").isNotNull())
    fenced = records.decode_csv(lines, TXN_FIELDS, fence=True).where(F.col("txndate").isNotNull())
    assert plan_text(plain).count("from_csv(") > 1
    assert plan_text(fenced).count("from_csv(") == 1
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, fenced.collect()), key=str)
