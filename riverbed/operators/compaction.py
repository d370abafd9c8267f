"""Latest-record views of keyed messages: topic compaction and upserts.

The latest record of a key is found with ``max`` over a struct whose leading fields are
the ordering key.  ``max`` is algebraic, so Spark reduces each key per input partition
before the shuffle; a key holding a third of the topic costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.fields import as_text


def latest_by_key(df: DataFrame) -> DataFrame:
    """Compact a topic: the latest record per non-NULL key, tombstoned keys removed.

    Keys compare as bytes.  A key's latest record has the greatest offset, ties across
    partitions going to the greater partition.  A NULL value is a tombstone; an empty
    value is not.  Key and value are returned as UTF-8 text.
    """
    latest = (
        df.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(F.struct("offset", "partition", "value", "timestamp")).alias("r"))
    )
    return latest.where(F.col("r.value").isNotNull()).select(
        as_text("key").alias("key"),
        as_text("r.value").alias("value"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"),
    )


def upsert_latest(
    updates: DataFrame,
    current: DataFrame,
    key: str = "custid",
    fields: Sequence[str] = ("firstname", "lastname", "age", "profession"),
    update_order: Sequence[str] = ("timestamp", "partition", "offset"),
    current_version: str = "batch",
) -> DataFrame:
    """One row per key: its latest update if any, else the current table's row.

    The latest update has the greatest ``update_order``.  From the current table the row
    with the greatest version wins; ties between different rows of that version go to the
    least by ``fields`` (NULLs first, strings in byte order), so the result is the same
    however the table was written.  ``source`` says which side each row came from.
    """
    # Rows without a key are grouped (as one NULL group) rather than filtered first: a
    # filter on a decoded key would be pushed below the decode and parse every row twice.
    newest = updates.groupBy(key).agg(F.max(F.struct(*update_order, *fields)).alias("u"))
    kept = current.groupBy(key).agg(
        F.min(F.struct((-F.col(current_version)).alias("_v"), *fields)).alias("c")
    )
    joined = newest.join(kept, key, "full_outer").where(F.col(key).isNotNull())
    from_update = F.col("u").isNotNull()
    return joined.select(
        key,
        *(F.when(from_update, F.col(f"u.{f}")).otherwise(F.col(f"c.{f}")).alias(f) for f in fields),
        F.when(from_update, F.lit("feed")).otherwise(F.lit("store")).alias("source"),
    )


def current_rows(
    table: DataFrame,
    key: str = "custid",
    fields: Sequence[str] = ("firstname", "lastname", "age", "profession"),
    version: str = "batch",
) -> DataFrame:
    """One row per key of a table that loads appended to: the row of the newest version.

    Ties between different rows of that version go to the least by ``fields`` (NULLs
    first, strings in byte order).  A single ``min`` over a struct led by the negated
    version, so each key is reduced before the shuffle.
    """
    best = table.groupBy(key).agg(F.min(F.struct((-F.col(version)).alias("_v"), *fields)).alias("c"))
    return best.where(F.col(key).isNotNull()).select(
        key, *(F.col(f"c.{f}").alias(f) for f in fields), (-F.col("c._v")).alias(version)
    )


def disagreements(
    updates: DataFrame,
    current: DataFrame,
    key: str = "custid",
    fields: Sequence[str] = ("firstname", "lastname", "age", "profession"),
    update_order: Sequence[str] = ("timestamp", "partition", "offset"),
    current_version: str = "batch",
) -> DataFrame:
    """Keys whose latest update and current table row disagree; keys that agree give no row.

    ``status`` is ``not_in_store``, ``not_in_topic`` or ``differs``; ``fields`` names the fields that
    differ, NULLs being equal to each other.  Updates without a key are left out.
    """
    newest = updates.groupBy(key).agg(F.max(F.struct(*update_order, *fields)).alias("u"))
    kept = current_rows(current, key, fields, current_version).select(key, F.struct(*fields).alias("c"))
    joined = newest.join(kept, key, "full_outer").where(F.col(key).isNotNull())
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"u.{f}").eqNullSafe(F.col(f"c.{f}")), f) for f in fields)))
    status = F.when(F.col("c").isNull(), "not_in_store").when(F.col("u").isNull(), "not_in_topic").otherwise("differs")
    found = joined.select(key, status.alias("status"), differing.alias("fields"))
    named = F.when(F.col("status") == "differs", F.col("fields")).otherwise(F.array().cast("array<string>"))
    return found.where((F.col("status") != "differs") | (F.size("fields") > 0)).withColumn("fields", named)


def newest_fields(updates: DataFrame, table: DataFrame, key: str, fields: Sequence[str], order: Sequence[str], version: str) -> DataFrame:
    """One row per key, each field from the newest record in which it is not NULL.

    ``updates`` are records with ``source``, newest by the greatest ``order``.  Rows of ``table`` are older than all of
    them, newest by ``version``, ties going to the field's least value.  ``sources`` names where the key occurs.
    """
    sides = [updates.select(key, "source", F.struct(*order).alias("at"), F.lit(None).cast("bigint").alias("age_rank"), *fields)]
    sides.append(table.select(key, F.lit("store").alias("source"), F.lit(None).cast(sides[0].schema["at"].dataType).alias("at"),
                              (-F.col(version)).alias("age_rank"), *fields))
    known = sides[0].unionByName(sides[1])
    aggregates = [F.array_sort(F.collect_set("source")).alias("sources")]  # a handful of names
    for f in fields:
        has = F.col(f).isNotNull()
        aggregates += [F.max(F.when(has & F.col("at").isNotNull(), F.struct("at", f))).alias(f"new_{f}"),
                       F.min(F.when(has & F.col("at").isNull(), F.struct("age_rank", f))).alias(f"old_{f}")]
    rows = known.groupBy(key).agg(*aggregates).where(F.col(key).isNotNull())
    return rows.select(key, *(F.coalesce(f"new_{f}.{f}", f"old_{f}.{f}").alias(f) for f in fields), "sources")
