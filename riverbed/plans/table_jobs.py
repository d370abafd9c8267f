"""Jobs that keep stored tables up to date from topics: merges, several outputs at once, an archive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.fields import as_text, plain_int, utc_date
from riverbed.operators import compaction, records
from riverbed.operators.records import CUSTOMER_FIELDS, fields_ddl
from riverbed.plans.topic_jobs import book_topic, customer_topic
from riverbed.session import new_work_dir
from riverbed.sources.tables import read_table, table_pattern
from riverbed.sources.topics import TopicArchive, TopicSource, read_topic
from riverbed.streaming.archive import PLACE, MessageArchive
from riverbed.streaming.fan_out import fan_out_writer
from riverbed.streaming.keyed_table import CHANGES, KeyedTable, keyed_table_writer, unseen
from riverbed.streaming.run import start_once
from riverbed.streaming.sinks import batch_recorder, path_exists, read_recorded

ORDER = ("timestamp", "partition", "offset")
CUSTOMER_DDL = fields_ddl(CUSTOMER_FIELDS)


# ---------------------------------------------------------------- merges by key


def customer_changes(feed: DataFrame) -> DataFrame:
    """Each customer's last change of every UTC day: the five fields, ``day`` and ``deleted``.

    A message without a value deletes the customer its key names.  Messages without a customer id
    are left out.
    """
    names = [n for n, _ in CUSTOMER_FIELDS]
    decoded = records.decode_csv(feed.withColumn("deleted", F.col("value").isNull()), CUSTOMER_FIELDS, keep=("key", "deleted", *ORDER))
    custid = F.when(F.col("deleted"), plain_int(as_text("key"))).otherwise(F.col("custid"))
    rows = decoded.withColumn("custid", custid).withColumn("day", utc_date(F.col("timestamp")))
    last = rows.groupBy("day", "custid").agg(F.max(F.struct(*ORDER, "deleted", *names[1:])).alias("last"))
    return last.where("custid IS NOT NULL").select("day", "custid", *(f"last.{c}" for c in (*names[1:], "deleted")))


def merge_daily(spark: SparkSession, table: KeyedTable, changes: DataFrame, work: str) -> None:
    """Merge changes into a table one ``day`` after the other; days merged before change nothing."""
    changes.write.partitionBy("day").parquet(f"{work}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{work}/changes")
    for day in sorted(r[0] for r in changes.select("day").distinct().collect()):
        table.merge(changes.where(F.col("day") == F.lit(day)).drop("day"), day.isoformat())


def customer_table_merge(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Merge the customer topic into the customer table day by day; report what each day changed."""
    work = new_work_dir(spark, "customer_table_merge")
    table = KeyedTable(f"{work}/customers", "custid", CUSTOMER_DDL, buckets)
    loaded = compaction.current_rows(read_table(spark, tables_dir, "customer_store")).drop("batch")
    table.merge(loaded.withColumn("deleted", F.lit(False)), "")  # before every day
    merge_daily(spark, table, customer_changes(read_topic(spark, customer_topic(tables_dir))), work)
    days = [[r["label"], *(r[c] for c in (*CHANGES, "rows"))] for r in table.merged(spark) if r["label"]]
    counts = ", ".join(f"{c} BIGINT" for c in (*CHANGES, "customers"))
    return spark.createDataFrame(days, f"day STRING, {counts}").withColumn("day", F.col("day").cast("date"))


# ---------------------------------------------------------------- several outputs from one read


def start_customer_ingest(spark: SparkSession, source: TopicSource, work: str, limits: Mapping[str, int] | None = None,
                          buckets: int = 16) -> None:
    """Load a customer topic from one read into clean rows, rejected messages, latest customers and counts.

    A message that is delivered again, at once or much later, is loaded once.  Below ``work``: ``messages``
    (checked rows by batch, ``status`` valid or malformed), ``latest`` (a keyed table), ``professions``.
    """
    names = [n for n, _ in CUSTOMER_FIELDS]
    ddl = f"{CUSTOMER_DDL}, timestamp TIMESTAMP, partition INT, offset BIGINT, status STRING, raw STRING, batch INT"

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        known = path_exists(spark, f"{work}/messages")
        stored = spark.read.schema(ddl).parquet(f"{work}/messages") if known else spark.createDataFrame([], ddl)
        new = unseen(batch, stored.where(F.col("batch") < batch_id), ["partition"])
        checked = records.validate_csv(new, CUSTOMER_FIELDS, required=("custid",), keep=ORDER)
        return checked.withColumn("raw", F.when(F.col("status") != "valid", F.col("raw")))

    latest = keyed_table_writer(latest_customers(work, buckets), ORDER)
    count = batch_recorder(f"{work}/professions")
    outputs = {
        "latest": lambda rows, batch_id: latest(rows.where("status = 'valid'").select(*names, *ORDER), batch_id),
        "professions": lambda rows, batch_id: count(
            offset_ranges(rows.where("status = 'valid'"), "profession", "partition"), batch_id),
    }
    stream = read_topic(spark, source, streaming=True, **(limits or {}))
    start_once(stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(
        fan_out_writer(f"{work}/messages", f"{work}/committed", prepare, outputs)))


def latest_customers(work: str, buckets: int = 16) -> KeyedTable:
    """The table of latest customers that an ingest keeps below ``work``."""
    return KeyedTable(f"{work}/latest", "custid", f"{CUSTOMER_DDL}, timestamp TIMESTAMP, partition INT, offset BIGINT", buckets)


def offset_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """Messages and their first and last offset, per key."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                                   F.max("offset").alias("last_offset"))


def ingest_report(spark: SparkSession, work: str) -> DataFrame:
    """Per output of an ingest and topic partition: the messages it holds and their offset range."""
    messages = read_recorded(spark, f"{work}/messages")
    counted = read_recorded(spark, f"{work}/professions").groupBy("partition").agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    parts = {
        "clean": offset_ranges(messages.where("status = 'valid'"), "partition"),
        "quarantine": offset_ranges(messages.where("status != 'valid'"), "partition"),
        "latest": offset_ranges(latest_customers(work).read(spark), "partition"),
        "professions": counted,
    }
    rows = [df.select(F.lit(name).alias("output"), "*") for name, df in parts.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def customer_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the customer topic from one read into four outputs; report what each holds."""
    work = new_work_dir(spark, "customer_topic_ingest")
    start_customer_ingest(spark, customer_topic(tables_dir), work)
    return ingest_report(spark, work)


# ---------------------------------------------------------------- archive of all topics


def archive_topics(spark: SparkSession, sources: Sequence[TopicSource], archive: MessageArchive, checkpoint: str,
                   limits: Mapping[str, int] | None = None) -> None:
    """Add what topics hold to an archive of messages, each once."""
    streams = [read_topic(spark, source, streaming=True, **(limits or {})) for source in sources]
    stream = streams[0]
    for other in streams[1:]:
        stream = stream.unionByName(other)
    start_once(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(archive.add))


def topic_archive_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the customer topic and both book topics; return the archive's messages as text."""
    work = new_work_dir(spark, "topic_archive_build")
    archive = MessageArchive(f"{work}/archive")
    topics = [customer_topic(tables_dir), book_topic(tables_dir), TopicArchive(table_pattern(tables_dir, "book_updates"))]
    archive_topics(spark, topics, archive, f"{work}/checkpoint")
    archive.compact(spark)
    return archive.read(spark).select(*PLACE, "timestamp", as_text("key").alias("key"), as_text("value").alias("value"))


# ---------------------------------------------------------------- master records


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer from topic, landed files and table, each field from the newest record that has it."""
    none = F.lit(None)
    feed = read_topic(spark, customer_topic(tables_dir)).select(
        F.lit("feed").alias("source"), F.col("timestamp").alias("time"), F.lit(1).alias("rank"), *ORDER[1:],
        none.cast("string").alias("file_name"), none.cast("int").alias("line_no"), as_text("value").alias("value"))
    files = read_table(spark, tables_dir, "customer_files").select(
        F.lit("files").alias("source"), F.col("file_time").alias("time"), F.lit(0).alias("rank"), none.cast("int").alias("partition"),
        none.cast("bigint").alias("offset"), "file_name", "line_no", "value")
    order = ("time", "rank", "partition", "offset", "file_name", "line_no")
    decoded = records.decode_csv(feed.unionByName(files), CUSTOMER_FIELDS, keep=("source", *order))
    return compaction.newest_fields(
        decoded, read_table(spark, tables_dir, "customer_store"), "custid", [n for n, _ in CUSTOMER_FIELDS[1:]], order, "batch")
