"""Picking one row per key from versioned or redelivered records.

Each helper is one aggregation on the key with max_by or min_by: the row (as a
struct) whose ordering value is greatest or smallest. Spark combines it
map-side, so a key with very many rows is reduced before the shuffle and
never lands whole in one task. Rows that tie on the ordering are copies by
the tables' contract, so whichever is kept is the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in others])
    ordering = order[0] if len(order) == 1 else F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    agg = F.max_by(packed, ordering) if latest else F.min_by(packed, ordering)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Per key, the row with the greatest version_col.

    Rows that tie on key and version are expected to be copies.
    """
    return _pick(df, keys, [F.col(version_col)], latest=True)


def earliest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the row with the smallest ordering tuple."""
    return _pick(df, keys, order, latest=False)


def first_receipts(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest received_at (later redeliveries dropped).

    Few events are redelivered, so combining before the shuffle would only sort
    every input split. Dealt by event_id first, rows are sorted once, in small parts.
    """
    return earliest_rows(events.repartition("event_id"), ["event_id"], [F.col("received_at")])


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest version by updated_at."""
    return latest_rows(orders, ["order_id"], "updated_at")


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per user_id: the profile version with the greatest updated_at."""
    return latest_rows(shoppers, ["user_id"], "updated_at")
