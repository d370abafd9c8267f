"""Jobs over tables that are folders of several files, as large tables are, and over single files."""

import glob
import os
import shutil
from datetime import datetime

import pytest

from riverbed.plans import table_jobs, topic_jobs
from riverbed.sources.topics import RECORD_DDL

LINES_DDL = "file_name STRING, file_time TIMESTAMP, line_no INT, value STRING"
AT = datetime(2026, 3, 1)
# Customers and books made up for the test
CUSTOMERS = ["1,Ann,Lee,30,Pilot", "2,Bo,Ray,41,Nurse", "3,Cy,Fox,x,Pilot", "4,Di"]
BOOKS = ['{"title":"A","author":"Moe","year_written":1950,"edition":"1","price":2.5}', '{"title":', '{"title":"B","author":"Zed"}']


def _messages(topic, values):
    return [(str(i).encode(), v.encode(), topic, i % 2, i, AT, 0) for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def same_tables(spark, tmp_path_factory):
    """One set of tables as folders of two files each, and as single files."""
    folders, files = (str(tmp_path_factory.mktemp(name)) for name in ("folders", "files"))
    tables = {
        "customer_feed": (_messages("customers", CUSTOMERS), RECORD_DDL), "book_feed": (_messages("books", BOOKS), RECORD_DDL),
        "customer_files": ([("c.csv", AT, i, v) for i, v in enumerate(CUSTOMERS, 1)], LINES_DDL),
        "book_files": ([("b.json", AT, i, v) for i, v in enumerate(BOOKS, 1)], LINES_DDL),
    }
    for name, (rows, ddl) in tables.items():
        df = spark.createDataFrame(rows, ddl)
        df.repartition(2).write.parquet(f"{folders}/{name}.parquet")
        df.coalesce(1).write.parquet(f"{files}/parts/{name}")
        shutil.copy(glob.glob(f"{files}/parts/{name}/part-*")[0], os.path.join(files, f"{name}.parquet"))
    return folders, files


@pytest.mark.parametrize("job", [
    topic_jobs.batch_preview,
    topic_jobs.book_decode_quarantine,
    topic_jobs.customer_decode_quarantine,
    topic_jobs.customer_fields_to_store,
    topic_jobs.customer_json_array_topic,
    topic_jobs.customer_json_object_topic,
    topic_jobs.customer_replay_to_store_once,
    topic_jobs.customer_topic_decode,
    topic_jobs.customer_topic_decode_timed,
    table_jobs.customer_topic_ingest,
    topic_jobs.customer_topic_route,
    topic_jobs.customer_typed_to_store,
    topic_jobs.profession_counts_fan_out,
    topic_jobs.profession_counts_update,
    topic_jobs.stream_sql_view,
], ids=lambda job: job.__name__)
def test_table_in_several_files(spark, same_tables, job):
    several, single = (sorted(map(str, job(spark, tables).collect())) for tables in same_tables)
    assert several and several == single
