"""Jobs over a topic: decode, validate, count, compact, replay and deliver messages.

Each job takes the topic as a :class:`~riverbed.sources.topics.TopicSource`, so the same
code reads a Kafka topic or an archive of its records.  ``limits`` bounds each
micro-batch: ``{"max_files_per_trigger": n}`` on an archive, ``{"max_offsets_per_trigger": n}``
on Kafka.  The ``(spark, tables_dir)``
functions at the bottom run a job over the ``customer_feed`` and ``book_feed`` archives
kept in a tables folder; streaming ones write under a fresh folder in the session's
checkpoint root and return their output read back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.functions.fields import as_text, utc_date
from riverbed.functions.json import json_field_types, json_object
from riverbed.functions.types import covering_type, merged_type
from riverbed.operators import aggregates, compaction, history, ordering, records
from riverbed.operators.records import BOOK_FIELDS, CUSTOMER_FIELDS, fields_ddl
from riverbed.session import MESSAGE_STATE, new_work_dir
from riverbed.sources.landing import read_parquet_dir
from riverbed.sources.store import StoreTable
from riverbed.sources.tables import read_table, table_pattern
from riverbed.sources.topics import TopicArchive, TopicSource, read_topic
from riverbed.streaming.redelivery import drop_redelivered
from riverbed.streaming.run import await_all, run_until_caught_up, session_settings, start_once, state_partitions, with_trigger
from riverbed.streaming.sinks import (
    batch_recorder,
    file_sink,
    path_exists,
    final_complete_output,
    latest_emitted,
    preview_recorder,
    quarantine_writer,
    read_csv_output,
    read_quarantined,
    read_recorded,
    table_batch_writer,
    topic_sink,
)

TOPIC_KEEP = ("partition", "offset")


def customer_topic(tables_dir: str) -> TopicArchive:
    """The archive of the ``customers`` topic in a tables folder."""
    return TopicArchive(table_pattern(tables_dir, "customer_feed"))


def book_topic(tables_dir: str) -> TopicArchive:
    """The archive of the ``books`` topic in a tables folder."""
    return TopicArchive(table_pattern(tables_dir, "book_feed"))


# ---------------------------------------------------------------- running counts


def professions(records_df: DataFrame) -> DataFrame:
    """The profession field of each customer message (NULL when missing or empty)."""
    return records.decode_csv(records_df, CUSTOMER_FIELDS).select("profession")


def start_profession_counts(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
    mode: str = "update",
):
    """Start the running count per profession; each batch's emitted rows kept under its id.

    In update mode a batch emits new totals only for the professions it touched; state
    keeps every profession's total and lives in the checkpoint, so a restart continues
    the totals.
    """
    stream = read_topic(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    counts = aggregates.count_by(professions(stream), "profession")
    writer = (
        counts.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_recorder(out))
    )
    with state_partitions(spark):
        return with_trigger(writer, trigger).start()


def profession_counts_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of customer records per profession over the customer topic.

    Counts every message, copies and retries included; malformed records count under the
    profession they decode to.  Returns the latest total emitted per profession.
    """
    work = new_work_dir(spark, "profession_counts_update")
    q = start_profession_counts(spark, customer_topic(tables_dir), f"{work}/emitted", f"{work}/checkpoint")
    run_until_caught_up(q)
    return latest_emitted(spark, f"{work}/emitted", ["profession"]).select("profession", "count")


def fan_out_counts(spark: SparkSession, source: TopicSource, work: str, limits: Mapping[str, int] | None = None) -> DataFrame:
    """One topic feeding three outputs, each with its own checkpoint.

    Decoded rows are appended to a Parquet folder, counts per profession go out in update
    mode and in complete mode.  A failure of any output stops all and is raised.
    Returns the complete-mode output after the last batch.
    """
    decoded = records.decode_csv(read_topic(spark, source, streaming=True, **(limits or {})), CUSTOMER_FIELDS, keep=TOPIC_KEEP)
    counts = aggregates.count_by(decoded.select("profession"), "profession")
    rows_q = file_sink(decoded, f"{work}/rows", f"{work}/checkpoints/rows").trigger(availableNow=True).start()
    with state_partitions(spark):
        update_q = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", f"{work}/checkpoints/update")
            .foreachBatch(batch_recorder(f"{work}/update"))
            .trigger(availableNow=True)
            .start()
        )
        complete_q = (
            counts.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{work}/checkpoints/complete")
            .foreachBatch(batch_recorder(f"{work}/complete"))
            .trigger(availableNow=True)
            .start()
        )
    await_all([rows_q, update_q, complete_q])
    return final_complete_output(spark, f"{work}/complete").select("profession", "count")


def profession_counts_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan the customer topic out to appended rows, update-mode and complete-mode counts."""
    return fan_out_counts(spark, customer_topic(tables_dir), new_work_dir(spark, "profession_counts_fan_out"))


def daily_profession_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records per profession for each UTC day of the message timestamp.

    Computed over the whole topic, so no row is dropped as late.
    """
    feed = read_topic(spark, customer_topic(tables_dir))
    decoded = records.decode_csv(feed, CUSTOMER_FIELDS, keep=("timestamp",))
    return aggregates.windowed_counts(decoded, "timestamp", "1 day", ("profession",))


def customer_age_stats_by_profession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, ages present, and min, max and mean age per profession."""
    decoded = records.decode_csv(read_topic(spark, customer_topic(tables_dir)), CUSTOMER_FIELDS)
    return aggregates.age_stats_by(decoded, "profession", "age")


def customer_feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer messages per validation outcome, to watch the share of malformed records."""
    outcomes = records.customer_outcome(read_topic(spark, customer_topic(tables_dir)))
    return aggregates.count_by(outcomes, "outcome", name="rows")


# ---------------------------------------------------------------- compaction and order


def customer_latest_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted customer topic: the latest record per key, deleted keys removed."""
    return compaction.latest_by_key(read_topic(spark, customer_topic(tables_dir)))


def upserted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the customer table once each customer's latest topic record has replaced theirs."""
    feed = records.decode_csv(
        read_topic(spark, customer_topic(tables_dir)), CUSTOMER_FIELDS, keep=("timestamp", "partition", "offset")
    )
    store = read_table(spark, tables_dir, "customer_store")
    return compaction.upsert_latest(feed, store)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``rows``, so that a replay leaves the same table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def customer_store_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Upsert each customer's latest topic record and write the table, one row per customer."""
    return _written(upserted_customers(spark, tables_dir), out or f"{new_work_dir(spark, 'customer_store_upsert')}/table")


def book_store_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the latest record per book code from both book topics and write the book table.

    Records without a key, or whose value is not one complete JSON object, are skipped.
    """
    feed = read_table(spark, tables_dir, "book_feed").unionByName(read_table(spark, tables_dir, "book_updates"))
    feed = feed.where(F.col("key").isNotNull()).withColumn("code", F.col("key").cast("string"))
    order = ("timestamp", "topic", "partition", "offset")
    books = records.decode_json(feed, BOOK_FIELDS, keep=("code", *order), objects_only=True)
    rows = compaction.upsert_latest(
        books, read_table(spark, tables_dir, "book_store"), "code", [n for n, _ in BOOK_FIELDS], order)
    return _written(rows, out or f"{new_work_dir(spark, 'book_store_upsert')}/table")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's versions in the topic, with the time span each held."""
    feed = read_topic(spark, customer_topic(tables_dir))
    return history.versions(records.decode_csv(feed, CUSTOMER_FIELDS, keep=("timestamp", *TOPIC_KEEP), fence=True))


def customer_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that the topic and the customer table disagree on, to check a load."""
    feed = read_topic(spark, customer_topic(tables_dir))
    decoded = records.decode_csv(feed, CUSTOMER_FIELDS, keep=("timestamp", *TOPIC_KEEP), fence=True)
    return compaction.disagreements(decoded, read_table(spark, tables_dir, "customer_store"))


def number_head(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first n customer messages in topic order with their decoded age."""
    decoded = records.decode_csv(read_topic(spark, customer_topic(tables_dir)), CUSTOMER_FIELDS, keep=TOPIC_KEEP)
    return ordering.head(decoded.select("partition", "offset", "age"), ["partition", "offset"], n)


# ---------------------------------------------------------------- decode and text


def customer_topic_decode_job(
    spark: SparkSession,
    source: TopicSource,
    work: str,
    trigger: str = "available_now",
    limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offsets, decode customers, append to Parquet."""
    decoded = records.decode_csv(read_topic(spark, source, streaming=True, **(limits or {})), CUSTOMER_FIELDS, keep=TOPIC_KEEP)
    q = with_trigger(file_sink(decoded, f"{work}/rows", f"{work}/checkpoint"), trigger).start()
    run_until_caught_up(q, rate_limited=bool(limits))
    return spark.read.parquet(f"{work}/rows")


def customer_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer message decoded into the five typed fields, read as a stream."""
    return customer_topic_decode_job(spark, customer_topic(tables_dir), new_work_dir(spark, "customer_topic_decode"))


def customer_topic_decode_timed(spark: SparkSession, tables_dir: str, interval: str = "20 seconds") -> DataFrame:
    """The customer decode on a fixed schedule; the interval decides only when batches start."""
    return customer_topic_decode_job(
        spark, customer_topic(tables_dir), new_work_dir(spark, "customer_topic_decode_timed"), trigger=interval
    )


def customer_topic_stamp(spark: SparkSession, tables_dir: str, run_date: date | str | None = None) -> DataFrame:
    """Decoded customer messages stamped with the processing date."""
    decoded = records.decode_csv(read_topic(spark, customer_topic(tables_dir)), CUSTOMER_FIELDS, keep=TOPIC_KEEP)
    return records.stamp_date(decoded, run_date)


def line_feed_stamp(spark: SparkSession, tables_dir: str, run_date: date | str | None = None) -> DataFrame:
    """Customer messages as unparsed text lines stamped with the processing date."""
    feed = read_topic(spark, customer_topic(tables_dir))
    lines = feed.select("partition", "offset", F.col("value").cast("string").alias("value"))
    return records.stamp_date(lines, run_date)


def customer_offset_replay(
    spark: SparkSession, tables_dir: str, starts: Mapping[int, int] | None = None
) -> DataFrame:
    """Replay from per-partition starting offsets (inclusive) and decode the messages."""
    starts = {0: 50} if starts is None else starts
    replayed = read_topic(spark, customer_topic(tables_dir), starting_offsets=starts)
    texts = replayed.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )
    return records.decode_csv(texts, CUSTOMER_FIELDS, keep=("key", "value", "partition", "offset", "timestamp"))


def book_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book message decoded into the five book fields."""
    return records.decode_json(read_topic(spark, book_topic(tables_dir)), BOOK_FIELDS, keep=TOPIC_KEEP)


def all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the customer and the book topic."""
    return read_topic(spark, customer_topic(tables_dir)).unionByName(read_topic(spark, book_topic(tables_dir)))


def topic_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both topics as text key and value with their metadata."""
    return records.message_text(all_topics(spark, tables_dir))


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, record count and time range of each partition of both topics."""
    return aggregates.partition_offsets(all_topics(spark, tables_dir))


# ---------------------------------------------------------------- validation


def validated_topic_job(
    spark: SparkSession,
    source: TopicSource,
    validate: Callable[[DataFrame], DataFrame],
    fields: Sequence[str],
    work: str,
    limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream a topic through a validator into clean and quarantine tables."""
    stream = validate(read_topic(spark, source, streaming=True, **(limits or {})))
    q = (
        stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(quarantine_writer(f"{work}/validated"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_quarantined(spark, f"{work}/validated", stream, fields, TOPIC_KEEP)


def customer_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer messages split into a clean table and a quarantine with raw text."""
    def validate(df: DataFrame) -> DataFrame:
        return records.validate_csv(df, CUSTOMER_FIELDS, required=("custid",), keep=TOPIC_KEEP)

    return validated_topic_job(
        spark, customer_topic(tables_dir), validate, [n for n, _ in CUSTOMER_FIELDS],
        new_work_dir(spark, "customer_decode_quarantine"),
    )


def book_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book messages split into a clean table and a quarantine with raw text."""
    def validate(df: DataFrame) -> DataFrame:
        return records.validate_json(df, BOOK_FIELDS, keep=TOPIC_KEEP)

    return validated_topic_job(
        spark, book_topic(tables_dir), validate, [n for n, _ in BOOK_FIELDS],
        new_work_dir(spark, "book_decode_quarantine"),
    )


# ---------------------------------------------------------------- deliveries


def topic_to_csv_files(
    spark: SparkSession,
    source: TopicSource,
    decode: Callable[[DataFrame], DataFrame],
    schema_ddl: str,
    out: str,
    checkpoint: str,
    limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offsets, decode it, append to a CSV folder.

    The folder and its checkpoint are a pair: a restart with no new input adds no rows,
    one after new input adds only the new rows, and a new checkpoint over a written
    folder is refused.  Returns the folder read back with ``schema_ddl``.
    """
    decoded = decode(read_topic(spark, source, streaming=True, **(limits or {})))
    start_once(file_sink(decoded, out, checkpoint, "csv"))
    return read_csv_output(spark, out, schema_ddl)


def decode_customers(df: DataFrame) -> DataFrame:
    """Customer messages decoded into the five typed fields."""
    return records.decode_csv(df, CUSTOMER_FIELDS)


def decode_books(df: DataFrame) -> DataFrame:
    """Book messages decoded into the five book fields."""
    return records.decode_json(df, BOOK_FIELDS)


def customer_topic_to_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer topic decoded into a checkpointed CSV folder, read back."""
    work = new_work_dir(spark, "customer_topic_to_csv_files")
    return topic_to_csv_files(
        spark, customer_topic(tables_dir), decode_customers, fields_ddl(CUSTOMER_FIELDS),
        f"{work}/csv", f"{work}/checkpoint",
    )


def book_topic_to_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book topic decoded into a checkpointed CSV folder, read back."""
    work = new_work_dir(spark, "book_topic_to_csv_files")
    return topic_to_csv_files(
        spark, book_topic(tables_dir), decode_books, fields_ddl(BOOK_FIELDS),
        f"{work}/csv", f"{work}/checkpoint",
    )


def transcode_to_topic(
    spark: SparkSession,
    source: TopicSource,
    transcode: Callable[[DataFrame], DataFrame],
    target,
    checkpoint: str,
    topic: str,
    limits: Mapping[str, int] | None = None,
) -> None:
    """Stream a topic through a transcoder and publish the result to another topic."""
    start_once(topic_sink(transcode(read_topic(spark, source, streaming=True, **(limits or {}))), target, checkpoint, topic))


def read_published(spark: SparkSession, archive: TopicArchive) -> DataFrame:
    """Records published to a topic archive, key and value as text."""
    return spark.read.parquet(archive.path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def customer_json_array_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer message as a JSON array of its comma-separated fields, published."""
    work = new_work_dir(spark, "customer_json_array_topic")
    target = TopicArchive(f"{work}/topic")
    transcode_to_topic(spark, customer_topic(tables_dir), records.json_array_messages, target, f"{work}/checkpoint", "customers_json")
    return read_published(spark, target)


def customer_json_object_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer message decoded and published as a JSON object (NULL fields left out)."""
    work = new_work_dir(spark, "customer_json_object_topic")
    target = TopicArchive(f"{work}/topic")
    transcode_to_topic(spark, customer_topic(tables_dir), records.json_object_messages, target, f"{work}/checkpoint", "customers_json")
    return read_published(spark, target)


def route_customers(df: DataFrame) -> DataFrame:
    """Customer messages, each addressed to the topic for valid or for rejected records.

    Key, value and partition stay as they are; headers name the topic, partition and offset of origin.
    """
    checked = records.validate_csv(
        df, CUSTOMER_FIELDS, required=("custid",), keep=("key", "value", "topic", *TOPIC_KEEP), raw=None)
    origin = [F.struct(F.lit(f"source_{c}").alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
              for c in ("topic", *TOPIC_KEEP)]
    target = F.when(F.col("status") == "valid", "customers-valid").otherwise("customers-rejected")
    return checked.select("key", "value", "partition", F.array(*origin).alias("headers"), target.alias("topic"))


def customer_topic_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer messages republished by validity, read back with keys, values and headers as text."""
    work = new_work_dir(spark, "customer_topic_route")
    routed = route_customers(read_topic(spark, customer_topic(tables_dir), streaming=True))
    start_once(topic_sink(routed, TopicArchive(f"{work}/topics"), f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/topics").select(
        "topic", "partition", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("headers").cast("array<struct<key:string,value:string>>").alias("headers"))


def topic_to_store(
    spark: SparkSession,
    source: TopicSource,
    transform: Callable[[DataFrame], DataFrame],
    store: StoreTable,
    checkpoint: str,
    trigger: str = "available_now",
    starting_offsets: Mapping[int, int] | str = "earliest",
    limits: Mapping[str, int] | None = None,
) -> None:
    """Append each micro-batch of a transformed topic to a table, tagged with its batch id.

    The checkpoint is required: batch ids then continue across restarts and a replayed
    batch replaces its own rows instead of doubling them.  It also names the job in a database
    table that several jobs write.
    """
    stream = transform(read_topic(spark, source, streaming=True, starting_offsets=starting_offsets, **(limits or {})))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        table_batch_writer(store, job_id=checkpoint))
    run_until_caught_up(with_trigger(writer, trigger).start(), rate_limited=bool(limits))


def positional_customer_fields(df: DataFrame) -> DataFrame:
    """Fields 1, 2 and 4 of each message as custid, fname and age text, no arity check."""
    return records.positional_fields(df, (("custid", 1), ("fname", 2), ("age", 4)))


def customer_fields_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer messages split by position and appended per micro-batch with its id."""
    work = new_work_dir(spark, "customer_fields_to_store")
    store = StoreTable(table="customer_fields", path=f"{work}/table")
    topic_to_store(spark, customer_topic(tables_dir), positional_customer_fields, store, f"{work}/checkpoint")
    return read_recorded(spark, store.path).select("custid", "fname", "age", "batch")


def customer_typed_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer records appended per micro-batch with its id."""
    work = new_work_dir(spark, "customer_typed_to_store")
    store = StoreTable(table="customers", path=f"{work}/table")
    topic_to_store(spark, customer_topic(tables_dir), decode_customers, store, f"{work}/checkpoint")
    return read_recorded(spark, store.path).select(*(n for n, _ in CUSTOMER_FIELDS), "batch")


def replay_to_store_once(spark: SparkSession, source: TopicSource, store: StoreTable, checkpoint: str) -> None:
    """Replay a topic from offset 0 in every partition in one run that stops by itself.

    A rerun on the same checkpoint loads only records not yet loaded.
    """
    topic_to_store(spark, source, decode_customers, store, checkpoint, trigger="available_now", starting_offsets="earliest")


def customer_replay_to_store_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole customer topic loaded once into a table, tagged with batch ids."""
    work = new_work_dir(spark, "customer_replay_to_store_once")
    store = StoreTable(table="customers", path=f"{work}/table")
    replay_to_store_once(spark, customer_topic(tables_dir), store, f"{work}/checkpoint")
    return read_recorded(spark, store.path).select(*(n for n, _ in CUSTOMER_FIELDS), "batch")


def decoded_customers_to_formats(spark: SparkSession, tables_dir: str, formats: Sequence[str] = ("json", "orc", "parquet")) -> DataFrame:
    """Decoded customers written as JSON, ORC and Parquet folders, each with its checkpoint.

    Returns every folder read back with the customer schema, tagged with its format.
    """
    work = new_work_dir(spark, "decoded_customers_to_formats")
    decoded = decode_customers(read_topic(spark, customer_topic(tables_dir), streaming=True))
    queries = [
        file_sink(decoded, f"{work}/{fmt}", f"{work}/checkpoints/{fmt}", fmt).trigger(availableNow=True).start()
        for fmt in formats
    ]
    await_all(queries)
    ddl = fields_ddl(CUSTOMER_FIELDS)
    parts = [
        spark.read.schema(ddl).format(fmt).load(f"{work}/{fmt}").select(F.lit(fmt).alias("format"), "*")
        for fmt in formats
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- line feed


def nonempty_line_fields_job(spark: SparkSession, source: TopicSource, work: str, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Messages read as text lines, five-field ones picked apart; empty batches skipped.

    Each non-empty micro-batch is handed on as a table under its batch id.
    """
    lines = read_topic(spark, source, streaming=True, **(limits or {})).where(F.col("value").isNotNull())
    fields = records.line_fields(lines, keep=TOPIC_KEEP)
    q = (
        fields.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(batch_recorder(f"{work}/batches", skip_empty=True))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    ddl = "partition INT, offset BIGINT, custid STRING, age STRING, profession STRING, batch INT"
    if not path_exists(spark, f"{work}/batches"):  # every batch was empty
        return spark.createDataFrame([], ddl).drop("batch")
    return spark.read.schema(ddl).parquet(f"{work}/batches").drop("batch")


def line_feed_fields_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, age and profession text of five-field customer messages, skipping empty batches."""
    return nonempty_line_fields_job(spark, customer_topic(tables_dir), new_work_dir(spark, "line_feed_fields_nonempty"))


# ---------------------------------------------------------------- inspection


def landed_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed lines that a table of a tables folder holds, as a stream."""
    ddl = "file_name STRING, file_time TIMESTAMP, line_no INT, value STRING"
    return read_parquet_dir(spark, table_pattern(tables_dir, name), ddl)


def stream_sql(spark: SparkSession, streams: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register streams as named views and run a user's SQL query over them."""
    for view, stream in streams.items():
        stream.createOrReplaceTempView(view)
    return spark.sql(sql)


PEOPLE_COUNT_SQL = """
    SELECT kind, name, COUNT(*) AS count
    FROM (SELECT 'profession' AS kind, profession AS name FROM customers
          UNION ALL SELECT 'author', author FROM books)
    GROUP BY kind, name
"""


def stream_sql_view(spark: SparkSession, tables_dir: str, sql: str = PEOPLE_COUNT_SQL, mode: str = "complete") -> DataFrame:
    """A user's SQL over two decoded streams: customer messages (view ``customers``) and landed books (``books``).

    By default it counts customers per profession and books per author.
    Aggregating queries run in ``complete`` mode, row-by-row ones in ``append`` mode;
    the result is the last complete output, or every appended row, read back.
    """
    work = new_work_dir(spark, "stream_sql_view")
    decoded = records.decode_csv(read_topic(spark, customer_topic(tables_dir), streaming=True), CUSTOMER_FIELDS, keep=TOPIC_KEEP)
    books = records.decode_json(landed_stream(spark, tables_dir, "book_files"), BOOK_FIELDS, keep=("file_name", "line_no"))
    result = stream_sql(spark, {"customers": decoded, "books": books}, sql)
    with state_partitions(spark):
        q = (
            result.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{work}/checkpoint")
            .foreachBatch(batch_recorder(f"{work}/out"))
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    if mode == "complete":
        return final_complete_output(spark, f"{work}/out")
    return read_recorded(spark, f"{work}/out").drop("batch")


def batch_preview_job(spark: SparkSession, stream: DataFrame, work: str, n: int = 20) -> DataFrame:
    """Schema and at most n rows of each micro-batch of any stream, kept for inspection."""
    q = (
        stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(preview_recorder(f"{work}/preview", n))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/preview").select(F.col("batch_id").cast("bigint").alias("batch_id"), "schema", "row")


def batch_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per-batch previews of decoded customers as the topic and the landed files deliver them."""
    work = new_work_dir(spark, "batch_preview")
    messages = records.decode_csv(read_topic(spark, customer_topic(tables_dir), streaming=True), CUSTOMER_FIELDS, keep=TOPIC_KEEP)
    landed = records.decode_csv(landed_stream(spark, tables_dir, "customer_files"), CUSTOMER_FIELDS, keep=("file_name", "line_no"))
    previews = [batch_preview_job(spark, stream, f"{work}/{name}", n).select(F.lit(name).alias("stream"), "*")
                for name, stream in (("topic", messages), ("files", landed))]
    return previews[0].unionByName(previews[1])


def book_latest_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted book topic: the latest record per book code, deleted codes removed."""
    return compaction.latest_by_key(read_topic(spark, book_topic(tables_dir)))


def book_feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book messages per validation outcome, to watch the share of malformed records."""
    outcomes = records.book_outcome(read_topic(spark, book_topic(tables_dir)))
    return aggregates.count_by(outcomes, "outcome", name="rows")


def schema_drift(messages: DataFrame, sample: DataFrame) -> DataFrame:
    """Count messages per ``topic``, top-level ``field`` and ``json_type``, and say which are ``expected``.

    ``messages`` has ``topic`` and ``value``; values that are not one complete JSON object are left out.
    A field of the ``sample`` (JSON lines in ``value``) that a message lacks has the type ``missing``.
    Expected are the types the sample has for a field, null, missing, and integers for decimals.
    """
    # One row per field and type of the sample: bounded by the width of its records.
    seen = sample.select(F.inline(json_field_types(F.col("value")))).distinct().collect()
    allowed = {r["field"]: {"null", "missing"} for r in seen}
    for r in seen:
        allowed[r["field"]] |= {r["json_type"]} | ({"integer"} if r["json_type"] == "decimal" else set())
    names = F.array(*map(F.lit, sorted(allowed))).cast("array<string>")
    typed = messages.select("topic", json_field_types(F.col("value").cast("string")).alias("has"))
    missing = F.transform(F.array_except(names, F.col("has.field")),
                          lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
    fields = typed.select("topic", F.explode(F.concat("has", missing)).alias("f")).select("topic", "f.*")
    expected = F.lit(False)
    for name, types in sorted(allowed.items()):
        expected = expected | ((F.col("field") == name) & F.col("json_type").isin(*sorted(types)))
    return aggregates.count_by(fields, "topic", "field", "json_type", name="messages").withColumn("expected", expected)


def book_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where messages of both book topics depart from the schema of the book sample."""
    messages = read_table(spark, tables_dir, "book_feed").unionByName(read_table(spark, tables_dir, "book_updates"))
    sample = read_table(spark, tables_dir, "sample_files").where(F.col("name") == "book_sample.json")
    return schema_drift(messages, sample)


def merged_schema(values: DataFrame, value: str = "value") -> DataFrame:
    """The columns that hold every top-level field of all JSON objects among ``values`` without loss.

    One aggregate merges the types of all rows.  Returns ``position``, ``column_name`` and ``data_type``; text that
    is not one complete object is left out.
    """
    objects = values.select(json_object(F.col(value).cast("string")).alias("object")).where("object IS NOT NULL")
    found = objects.agg(F.schema_of_variant_agg("object")).first()[0]  # one type
    merged = merged_type(found)
    fields = sorted(merged.fields, key=lambda f: f.name.encode()) if isinstance(merged, StructType) else []
    rows = [(i, f.name, covering_type(f.dataType)) for i, f in enumerate(fields, 1)]
    return values.sparkSession.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")


def read_with_schema(values: DataFrame, columns: DataFrame, value: str = "value") -> DataFrame:
    """JSON objects as the columns that :func:`merged_schema` found; mixed values come as their JSON text."""
    named = ", ".join(f"`{r.column_name.replace('`', '``')}` {r.data_type}" for r in columns.orderBy("position").collect())
    text = F.col(value).cast("string")
    rows = values.select(F.when(json_object(text).isNotNull(), F.from_json(text, named)).alias("object"))
    return rows.where("object IS NOT NULL").select("object.*")


def book_merged_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One schema for the messages of both book topics and the landed book lines."""
    tables = (read_table(spark, tables_dir, t).select(F.col("value").cast("string").alias("value"))
              for t in ("book_feed", "book_updates", "book_files"))
    return merged_schema(reduce(DataFrame.unionByName, tables))


def store_daily_sketches(rows: DataFrame, day: str, key: str, path: str, precision: int = 14) -> None:
    """Write one sketch per day of the distinct values of ``key``; days written again are replaced.

    A sketch takes up to ``2 ** precision`` bytes and errs by 1.04 / sqrt of that, 0.8 % by default.
    """
    sketches = rows.where(F.col(key).isNotNull()).groupBy(day).agg(F.hll_sketch_agg(key, precision).alias("sketch"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def distinct_in_spans(sketches: DataFrame, day: str = "day", spans: Sequence[int] = (1, 7, 28), name: str = "customers") -> DataFrame:
    """For each stored day, the distinct values of spans of so many days that end with it."""
    ahead = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ahead"), day, "sketch")
    ahead = ahead.withColumn(day, F.date_add(day, F.col("ahead")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("sketch")))).cast("double").alias(f"{name}_{n}d")
              for n in spans]
    return ahead.groupBy(day).agg(*counts, F.min("ahead").alias("nearest")).where("nearest = 0").drop("nearest")


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different customers active per day, week and four weeks, from stored daily sketches."""
    path = f"{new_work_dir(spark, 'active_customers')}/sketches"
    feed = records.decode_csv(read_topic(spark, customer_topic(tables_dir)), CUSTOMER_FIELDS[:1], keep=("timestamp",), fence=True)
    store_daily_sketches(feed.withColumn("day", utc_date(F.col("timestamp"))), "day", "custid", path)
    return distinct_in_spans(spark.read.schema("sketch BINARY, day DATE").parquet(path))


# Updates are looked for in the slice of time that a book message lies in, and in the next one.
LAUNCH_UPDATES_SQL = """
    SELECT b.code, b.partition AS book_partition, b.offset AS book_offset, b.at AS announced_at, b.price,
           u.partition AS update_partition, u.offset AS update_offset, u.at AS updated_at, u.price AS new_price
    FROM (SELECT *, explode(array(slice, slice + 1)) AS near FROM book_messages) b
    JOIN book_changes u ON b.code = u.code AND b.near = u.slice
     AND u.at >= b.at AND u.at <= b.at + make_dt_interval(0, 0, 0, {seconds})
"""


def book_prices(stream: DataFrame, span_seconds: int, delay: str | None = None) -> DataFrame:
    """Keyed book messages of a stream, each once: ``code``, ``at``, ``slice`` (of time), ``price`` and its place.

    With ``delay``, messages that arrive later than that behind the newest are dropped, and so is old state.
    """
    keyed = stream.where(F.col("key").isNotNull()).select(as_text("key").alias("code"), "value", F.col("timestamp").alias("at"), *TOPIC_KEEP)
    if delay:
        keyed = keyed.withWatermark("at", delay)
    once = keyed.dropDuplicates([*TOPIC_KEEP, *(["at"] if delay else [])])
    prices = records.decode_json(once, BOOK_FIELDS[-1:], keep=("code", "at", *TOPIC_KEEP), objects_only=True)
    return prices.withColumn("slice", F.floor(F.unix_seconds("at") / F.lit(span_seconds)))


def launch_updates_job(spark: SparkSession, books: TopicSource, updates: TopicSource, work: str, span: str = "7 days",
                       delay: str | None = None, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Each book message with the updates of its book sent within ``span`` after it.

    Both topics are streams that SQL queries see as ``book_messages`` and ``book_changes``.  A hot book's messages
    meet by slices of time, not in one task.  Without ``delay`` a message counts however late it comes.
    """
    seconds = aggregates.duration_seconds(span)
    streams = {name: book_prices(read_topic(spark, source, streaming=True, **(limits or {})), seconds, delay)
               for name, source in (("book_messages", books), ("book_changes", updates))}
    pairs = stream_sql(spark, streams, LAUNCH_UPDATES_SQL.format(seconds=seconds))
    with state_partitions(spark):
        start_once(file_sink(pairs, f"{work}/pairs", f"{work}/checkpoint"))
    return spark.read.schema(pairs.schema).parquet(f"{work}/pairs")


def book_launch_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book messages joined with the updates of the week after them, both topics read as streams."""
    updates = TopicArchive(table_pattern(tables_dir, "book_updates"))
    return launch_updates_job(spark, book_topic(tables_dir), updates, new_work_dir(spark, "book_launch_updates"))


# ---------------------------------------------------------------- messages delivered again


def topic_once_job(spark: SparkSession, source: TopicSource, work: str, within: str = "1 day",
                   limits: Mapping[str, int] | None = None) -> DataFrame:
    """A topic's messages without those delivered again ``within`` that time, appended to a checkpointed folder.

    A restart goes on with the messages remembered, whose places are kept on the executors' disks.  Returns
    all messages delivered so far.
    """
    once = drop_redelivered(read_topic(spark, source, streaming=True, **(limits or {})), within)
    with session_settings(spark, MESSAGE_STATE):
        start_once(file_sink(once, f"{work}/messages", f"{work}/checkpoint"))
    return spark.read.schema(once.schema).parquet(f"{work}/messages")


def customer_topic_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer topic streamed without the messages that were delivered again."""
    return records.message_text(topic_once_job(spark, customer_topic(tables_dir), new_work_dir(spark, "customer_topic_once")))
