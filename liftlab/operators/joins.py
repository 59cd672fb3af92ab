"""Joining raw events to per-shopper or per-visit rows when one key owns a large share of the events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_busy(events: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """events JOIN rows, where one key may own a large share of the events (keys are not null).

    The key is wrapped in a struct, so both sides are dealt anew for this join
    whatever their order was. Adaptive execution can then split the events of a
    skewed key over several tasks, provided that the next aggregation is not by
    the plain key, which would have to deal the rows anew once more.
    """
    wrapped = F.struct(key).alias("_key")
    return rows.select(wrapped, "*").join(events.select(wrapped, "*").drop(key), "_key").drop("_key")
