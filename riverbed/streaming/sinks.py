"""Outputs of streaming queries: file folders, topics, tables written per micro-batch.

Exactly-once file outputs pair one folder with one checkpoint.  Per-batch writers tag
rows with the micro-batch id and replace that batch's rows when Spark replays it after a
failure between write and commit, so a replay never doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riverbed.operators.records import tag_batch
from riverbed.sources.store import StoreTable
from riverbed.sources.topics import KafkaTopic, TopicArchive

# CSV options under which every string survives a write and a read back: RFC quoting,
# and no trimming of leading or trailing spaces (Spark's writer trims by default).
CSV_EXACT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}


# What an empty string is read as, before it becomes one again: Spark reads it as NULL otherwise.
EMPTY_MARK = "\u0001empty\u0001"
# A file whose rows may hold line breaks is read by one task, so files are kept small.
CSV_FILE_ROWS = "500000"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (HDFS, object store or local)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def check_pairing(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse to start a new checkpoint over a folder that a file sink already wrote.

    The sink's log in ``_spark_metadata`` records batch ids; a new checkpoint restarts ids
    at 0 and its batches would be skipped as already written.
    """
    if path_exists(spark, f"{output}/_spark_metadata") and not path_exists(spark, f"{checkpoint}/commits"):
        raise RuntimeError(
            f"{output} was written under another checkpoint; use that checkpoint or a new folder"
        )


def file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Append-only file folder (parquet, csv, json, orc) paired with its own checkpoint."""
    check_pairing(df.sparkSession, path, checkpoint)
    opts = dict(CSV_EXACT, maxRecordsPerFile=CSV_FILE_ROWS) if file_format == "csv" else {}
    opts.update(options or {})
    w = (
        df.writeStream.format(file_format)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .options(**opts)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def read_csv_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`file_sink` back with its schema.

    Strings come back exactly: line breaks inside quotes do not end a row, and a quoted empty
    field is an empty string, an unquoted one NULL.
    """
    rows = spark.read.schema(schema).options(**CSV_EXACT, multiLine="true", emptyValue=EMPTY_MARK).csv(path)
    return rows.select(*(F.when(F.col(n) == EMPTY_MARK, "").otherwise(F.col(n)).alias(n) if t == "string" else n
                         for n, t in rows.dtypes))


def topic_sink(df: DataFrame, target: KafkaTopic | TopicArchive, checkpoint: str, topic: str | None = None) -> DataStreamWriter:
    """Publish records to a Kafka topic, or append them to a topic archive.

    Records have ``key`` and ``value`` and may set their own ``partition``, ``headers`` (pairs of a
    text ``key`` and a binary ``value``) and, where no ``topic`` is given for all, ``topic``.
    """
    own = [c for c in ("partition", "headers", *([] if topic else ["topic"])) if c in df.columns]
    records = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *own)
    if isinstance(target, KafkaTopic):
        writer = (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .options(**dict(target.options))
        )
        return writer if "topic" in own else writer.option("topic", topic or target.topic)
    if "topic" not in own:
        records = records.withColumn("topic", F.lit(topic).cast("string"))
    return file_sink(records, target.path, checkpoint)


def write_batch_to_path(df: DataFrame, batch_id: int, path: str, batch_column: str = "batch") -> None:
    """Replace the rows of batch ``batch_id`` in a Parquet table partitioned by batch.

    The batch's rows go to their own ``<batch_column>=<id>`` folder, which a write
    replaces as a whole, so a replayed batch replaces its rows and touches no other batch.
    """
    df.write.mode("overwrite").parquet(f"{path}/{batch_column}={int(batch_id)}")


def delete_batch_sql(spark: SparkSession, store: StoreTable, batch_column: str, job_column: str) -> str:
    """The statement that deletes one batch of one job, names quoted as the database does."""
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(store.url)
    batch, job = (dialect.quoteIdentifier(c) for c in (batch_column, job_column))
    return f"DELETE FROM {store.table} WHERE {batch} = ? AND {job} = ?"


def _table_exists(spark: SparkSession, conn, store: StoreTable) -> bool:
    """Whether the table can be queried, under whatever schema its name gives."""
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(store.url)
    stmt = conn.createStatement()
    try:
        stmt.executeQuery(dialect.getTableExistsQuery(store.table))
        return True
    except Py4JJavaError:
        return False
    finally:
        stmt.close()


def write_batch_to_jdbc(
    df: DataFrame,
    batch_id: int,
    store: StoreTable,
    batch_column: str = "batch",
    *,
    job_id: str,
    job_column: str = "job",
) -> None:
    """Replace the rows of batch ``batch_id`` in a database table, then append the batch.

    The delete makes a replayed batch replace its own rows.  Batch ids restart at 0 under
    a new checkpoint, so ``job_id`` must live as long as the checkpoint: rows are tagged with
    it and the delete is scoped to it.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in store.properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(store.url, props)
    try:
        if _table_exists(spark, conn, store):
            stmt = conn.prepareStatement(delete_batch_sql(spark, store, batch_column, job_column))
            stmt.setLong(1, batch_id)
            stmt.setString(2, job_id)
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()
    out = tag_batch(df, batch_id, batch_column).withColumn(job_column, F.lit(job_id))
    out.write.jdbc(store.url, store.table, mode="append", properties=dict(store.properties))


def table_batch_writer(store: StoreTable, batch_column: str = "batch", job_id: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to a table, tagged by id.

    A database table needs a ``job_id``, which scopes the rows of one checkpoint in it.
    """
    if store.url and job_id is None:
        raise ValueError("a database table needs a job_id that lives as long as the checkpoint")

    def write(df: DataFrame, batch_id: int) -> None:
        if store.url:
            write_batch_to_jdbc(df, batch_id, store, batch_column, job_id=job_id)
        else:
            write_batch_to_path(df, batch_id, store.path, batch_column)

    return write


def batch_recorder(path: str, skip_empty: bool = False, batch_column: str = "batch") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping each batch's emitted rows under its batch id.

    With ``skip_empty`` a batch with no rows does no work at all.
    """

    def record(df: DataFrame, batch_id: int) -> None:
        if skip_empty and df.isEmpty():
            return
        write_batch_to_path(df, batch_id, path, batch_column)

    return record


def read_recorded(spark: SparkSession, path: str, batch_column: str = "batch") -> DataFrame:
    """Rows kept by :func:`batch_recorder` or :func:`table_batch_writer`, batch as BIGINT."""
    df = spark.read.parquet(path)
    return df.withColumn(batch_column, F.col(batch_column).cast("bigint"))


def preview_recorder(path: str, n: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping the schema and at most n rows of each batch.

    Rows are kept as JSON text so that streams of any schema share one preview table.
    """

    def record(df: DataFrame, batch_id: int) -> None:
        sample = df.limit(n).select(
            F.lit(df.schema.simpleString()).alias("schema"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        write_batch_to_path(sample, batch_id, path, "batch_id")

    return record


def console_sink(df: DataFrame, rows: int = 20, checkpoint: str | None = None) -> DataStreamWriter:
    """Print at most ``rows`` rows of each micro-batch, untruncated, on the driver's console.

    For small results only; :func:`preview_recorder` keeps bounded samples in a table.
    """
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w


def connector_batch_writer(
    connector: str, options: Mapping[str, str], mode: str = "append", batch_column: str | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch through a named table connector.

    Connectors that treat ``overwrite`` as an upsert by key (as some key-value stores do)
    make a replayed batch harmless; with ``append`` the target must tolerate replays.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = tag_batch(df, batch_id, batch_column) if batch_column else df
        out.write.format(connector).mode(mode).options(**dict(options)).save()

    return write


def latest_emitted(spark: SparkSession, out: str, keys: Sequence[str], first_batch: int | None = None) -> DataFrame:
    """Latest emitted row per key among recorded batches (from ``first_batch`` on)."""
    rec = read_recorded(spark, out)
    if first_batch is not None:
        rec = rec.where(F.col("batch") >= first_batch)
    values = [c for c in rec.columns if c not in (*keys, "batch")]
    latest = rec.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values))


def final_complete_output(spark: SparkSession, out: str) -> DataFrame:
    """The rows a complete-mode output emitted in its last batch."""
    rec = read_recorded(spark, out)
    last = rec.agg(F.max("batch").alias("batch"))
    return rec.join(last, "batch").drop("batch")


def quarantine_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function sending valid rows to one folder and malformed ones to another.

    The rows' ``status`` names the folder below the batch's own, which a replayed batch
    replaces.  Each row is decoded and written once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy("status").parquet(f"{path}/batch={int(batch_id)}")

    return write


def read_quarantined(spark: SparkSession, path: str, validated: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Clean and quarantined rows of a ``validated`` frame read back, each with its status.

    Quarantined rows have their raw text and no decoded fields.
    """
    rows = spark.read.schema(validated.schema).parquet(path)
    valid = F.col("status") == "valid"
    return rows.select(*keep, "status", "raw", *(F.when(valid, F.col(f)).alias(f) for f in fields))
