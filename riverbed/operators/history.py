"""Change history of keyed records: one row per version with the time span it held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(
    records: DataFrame,
    key: str = "custid",
    fields: Sequence[str] = ("firstname", "lastname", "age", "profession"),
    order: Sequence[str] = ("timestamp", "partition", "offset"),
    time_slice: str = "hour",
) -> DataFrame:
    """One row per version of each key: ``version`` from 1, ``fields``, ``valid_from``, ``valid_to``.

    A record opens a version if it is the key's first or differs in a field from the record just
    before it; NULLs are equal to each other.  The first of ``order`` is the record's time.  The last
    version has no ``valid_to``.  Records without a key are left out.

    A key's records are compared within slices of time, and then only the slices' ends with each
    other, so that a key with very many records is spread over tasks.
    """
    rows = records.where(F.col(key).isNotNull()).select(
        key, F.date_trunc(time_slice, order[0]).alias("slice"), F.struct(*order).alias("at"), F.struct(*fields).alias("state"))
    within = Window.partitionBy(key, "slice").orderBy("at")
    opening = rows.withColumn("before", F.lag("state").over(within)).where(~F.col("state").eqNullSafe(F.col("before")))
    opening = opening.select(
        key, "slice", "at", "state", F.row_number().over(within).alias("nth"),
        F.lead(f"at.{order[0]}").over(within).alias("next"))

    # The first row of a slice opens no version if the slice before ended in the same state.
    slices = opening.groupBy(key, "slice").agg(
        F.min(F.struct("at", "state")).alias("first"), F.max(F.struct("at", "state")).alias("last"),
        F.min(F.when(F.col("nth") == 2, F.col(f"at.{order[0]}"))).alias("second"), F.count(F.lit(1)).alias("n"))
    by_slice = Window.partitionBy(key).orderBy("slice")
    slices = slices.withColumn("goes_on", F.col("first.state").eqNullSafe(F.lag("last.state").over(by_slice)).cast("int"))
    begins = F.when(F.col("goes_on") == 1, F.col("second")).otherwise(F.col(f"first.at.{order[0]}"))
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    later = by_slice.rowsBetween(1, Window.unboundedFollowing)
    slices = slices.withColumn("begins", begins).select(
        key, "slice", "goes_on", F.coalesce(F.sum(F.col("n") - F.col("goes_on")).over(earlier), F.lit(0)).alias("earlier"),
        F.first("begins", ignorenulls=True).over(later).alias("then"))
    # Null-safe on the slice, so that both sides keep the same plan and share one decode and shuffle.
    slices = slices.withColumnsRenamed({key: "_key", "slice": "_slice"})
    same = (F.col(key) == F.col("_key")) & F.col("slice").eqNullSafe(F.col("_slice"))
    return opening.join(slices, same).where("nth > goes_on").select(
        key, (F.col("earlier") + F.col("nth") - F.col("goes_on")).alias("version"), *(f"state.{f}" for f in fields),
        F.col(f"at.{order[0]}").alias("valid_from"), F.coalesce("next", "then").alias("valid_to"))
