"""Topic readers: a Kafka topic, or an archive of its records kept as Parquet files.

Both give the record columns of Spark's Kafka source (key, value, topic, partition,
offset, timestamp, timestampType), so every job downstream is the same.  An archive is a
folder of Parquet files; new files are new records, which makes it a file stream source
with checkpointed progress.  Replays from given offsets become a filter on
(partition, offset) there, and a ``startingOffsets`` option on Kafka.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
EARLIEST = -2
LATEST = -1


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster; needs the spark-sql-kafka package on the classpath."""

    topic: str
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TopicArchive:
    """Records of a topic stored as Parquet files with the Kafka record columns.

    ``file_glob`` selects the archive's files when the folder holds other files too.
    """

    path: str
    file_glob: str | None = None


TopicSource = KafkaTopic | TopicArchive


def offsets_json(topic: str, starts: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` JSON for per-partition starts (-2 earliest, -1 latest)."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(starts.items())}})


def replay_predicate(starts: Mapping[int, int], latest: Mapping[int, int] | None = None) -> Column:
    """Rows replayed from per-partition starting offsets, inclusive.

    -2 is the earliest offset; -1 is the latest, which replays nothing already present
    (``latest`` may give the next offset per partition; without it the partition is
    skipped).  Partitions not named start at the earliest offset.
    """
    cond = F.lit(True)
    for p, start in starts.items():
        in_p = F.col("partition") == F.lit(p)
        if start == EARLIEST:
            continue
        if start == LATEST:
            bound = (latest or {}).get(p)
            keep = F.col("offset") >= F.lit(bound) if bound is not None else F.lit(False)
        else:
            keep = F.col("offset") >= F.lit(start)
        cond = cond & (~in_p | keep)
    return cond


def read_topic(
    spark: SparkSession,
    source: TopicSource,
    *,
    streaming: bool = False,
    starting_offsets: Mapping[int, int] | str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic's records as a batch table or as a stream.

    ``starting_offsets`` is ``'earliest'``, ``'latest'`` or a partition -> offset map.
    On Kafka a map must name every partition.
    """
    if isinstance(source, KafkaTopic):
        reader = spark.readStream if streaming else spark.read
        r = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .options(**dict(source.options))
        )
        if isinstance(starting_offsets, str):
            r = r.option("startingOffsets", starting_offsets)
        else:
            r = r.option("startingOffsets", offsets_json(source.topic, starting_offsets))
        if streaming and max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return r.load()

    reader = spark.readStream if streaming else spark.read
    r = reader.schema(RECORD_DDL)
    if source.file_glob:
        r = r.option("pathGlobFilter", source.file_glob)
    if streaming and max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if starting_offsets == "latest" and streaming:
        raise ValueError("an archive stream starts at its earliest file; pass an offset map instead")
    df = r.parquet(source.path)
    if starting_offsets == "latest":
        df = df.where(F.lit(False))
    if isinstance(starting_offsets, Mapping):
        df = df.where(replay_predicate(starting_offsets))
    return df
