"""Removing messages that a topic delivers again, with state that stops growing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVED = "_arrived"


def drop_redelivered(stream: DataFrame, within: str, key: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """A stream without rows whose ``key`` arrived before, at most ``within`` earlier.

    The time counts from a row's arrival, not from its own timestamp: a message that is new but old is never
    taken for late and lost.  Keys are forgotten after one to two times ``within``; a copy that comes later still
    passes once.  NULLs in the key are equal to each other.  The stream must have no watermark of its own.
    """
    timed = stream.withColumn(ARRIVED, F.current_timestamp()).withWatermark(ARRIVED, within)
    return timed.dropDuplicatesWithinWatermark(list(key)).drop(ARRIVED)
