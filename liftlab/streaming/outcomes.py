"""Keeping shopper outcomes current while events and orders stream in.

The event stream merges per-shopper stage flags (max per batch) and the order
stream merges order versions into batch folders. Merging is a maximum for
flags and a latest-version pick for orders, both insensitive to repeats,
order and batch boundaries, so redeliveries, re-sent orders and replayed
batches change nothing and late rows still count. After each micro-batch the
outcome rows of the shoppers it touched are recomputed from the merged state
and stored, so the outcome table is current batch by batch, and the change of
the funnel counts those rows cause is stored as a summary delta.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.ratios import percent
from liftlab.operators import metrics, model
from liftlab.operators.versions import latest_rows
from liftlab.streaming.feeds import batch_folder, per_batch, read_store, run_to_end, write_batch


@dataclass(frozen=True)
class OutcomeStore:
    """Folders of the streaming outcome state under a root."""

    root: str

    @property
    def flags(self) -> str:
        return os.path.join(self.root, "flags")

    @property
    def orders(self) -> str:
        return os.path.join(self.root, "orders")

    @property
    def outcomes(self) -> str:
        return os.path.join(self.root, "outcomes")

    @property
    def summary(self) -> str:
        return os.path.join(self.root, "summary_deltas")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def refresh_touched(spark: SparkSession, store: OutcomeStore, arm_assignments: DataFrame,
                    shoppers: DataFrame, touched: DataFrame, batch_tag: str) -> None:
    """Recomputes the outcome rows of the shoppers a micro-batch touched and stores them as a delta.

    `touched` holds the batch's user_ids. Only their merged flags and orders
    are recomputed. Each delta carries a
    sequence number (the refresh time), and the current table keeps the
    latest row per experiment and shopper. Outcome rows only gain flags or
    change revenue, never vanish, so the latest refresh is always complete
    for its shoppers.
    """
    ids = touched.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    stored_flags = read_store(spark, store.flags)
    if stored_flags is None:
        # No event batch yet: no shopper is active, so no outcome row exists.
        stored_flags = spark.createDataFrame(
            [], "user_id string, " + ", ".join(f"{c} int" for c in model.FLAG_COLUMNS))
    flags = stored_flags.join(ids, "user_id", "left_semi")
    flags = flags.groupBy("user_id").agg(*[F.max(c).alias(c) for c in model.FLAG_COLUMNS])
    orders = read_store(spark, store.orders)
    revenue = (model.user_revenue(orders.join(ids, "user_id", "left_semi")) if orders is not None
               else spark.createDataFrame([], "user_id string, orders bigint, revenue decimal(18,2)"))
    rows = model.outcome_rows(arm_assignments.join(ids, "user_id", "left_semi"),
                              shoppers.join(ids, "user_id", "left_semi"), flags, revenue)
    rows = rows.withColumn("_seq", F.lit(time.time_ns() // 1000))
    rows.write.mode("overwrite").parquet(os.path.join(store.outcomes, "_staging", f"tag={batch_tag}"))
    rows = spark.read.parquet(os.path.join(store.outcomes, "_staging", f"tag={batch_tag}")).drop("tag")
    previous = previous_rows(spark, store, ids, batch_tag)
    # The summary delta is stored before the outcome delta: a replay of this
    # batch recomputes both from the state before it and rewrites both.
    summary_delta(rows, previous).write.mode("overwrite").parquet(os.path.join(store.summary, f"tag={batch_tag}"))
    rows.write.mode("overwrite").parquet(os.path.join(store.outcomes, f"tag={batch_tag}"))


def previous_rows(spark: SparkSession, store: OutcomeStore, ids: DataFrame, batch_tag: str) -> DataFrame | None:
    """Current outcome rows of the given shoppers before this batch (its own earlier attempts excluded)."""
    try:
        deltas = spark.read.parquet(store.outcomes)
    except AnalysisException:
        return None
    deltas = deltas.where(F.col("tag") != F.lit(batch_tag)).drop("tag")
    deltas = deltas.join(ids, "user_id", "left_semi")
    return latest_rows(deltas, ["experiment_id", "user_id"], "_seq")


SUMMARY_COUNTS = (("sessions", None), ("product_views", "viewed_product"),
                  ("carts", "added_to_cart"), ("purchases", "purchased"))


def summary_delta(new: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Change of the funnel counts per experiment and arm: new rows count +1, replaced rows -1."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select("experiment_id", "variant", *[
            (F.lit(sign) * (F.lit(1) if flag is None else F.col(flag))).cast("long").alias(name)
            for name, flag in SUMMARY_COUNTS])
    parts = signed(new, 1) if previous is None else signed(new, 1).unionByName(signed(previous, -1))
    return parts.groupBy("experiment_id", "variant").agg(*[F.sum(n).alias(n) for n, _ in SUMMARY_COUNTS])


def current_funnel_summary(spark: SparkSession, store: OutcomeStore) -> DataFrame:
    """The stored funnel summary: summed deltas per experiment and arm, with step percentages."""
    deltas = read_store_or_none(spark, store.summary)
    if deltas is None:
        return metrics.funnel_summary(empty_outcomes(spark))
    g = (deltas.groupBy("experiment_id", "variant").agg(*[F.sum(n).cast("long").alias(n) for n, _ in SUMMARY_COUNTS])
         .where(F.col("sessions") > 0))
    return g.select(
        "experiment_id", "variant", "sessions", "product_views", "carts", "purchases",
        percent("product_views", "sessions").alias("session_to_view_pct"),
        percent("carts", "product_views").alias("view_to_cart_pct"),
        percent("purchases", "carts").alias("cart_to_purchase_pct"))


def read_store_or_none(spark: SparkSession, folder: str) -> DataFrame | None:
    """A tag-partitioned store without its tag column; None before anything was stored."""
    try:
        return spark.read.parquet(folder).drop("tag")
    except AnalysisException:
        return None


def empty_outcomes(spark: SparkSession) -> DataFrame:
    """An outcome table with no rows."""
    schema = ("experiment_id string, user_id string, acquisition_channel string, device string, "
              "country string, variant string, assigned_at timestamp, "
              + ", ".join(f"{c} int" for c in model.FLAG_COLUMNS) + ", revenue decimal(18,2)")
    return spark.createDataFrame([], schema)


def current_outcomes(spark: SparkSession, store: OutcomeStore) -> DataFrame:
    """The outcome table: latest stored row per experiment and shopper."""
    deltas = read_store_or_none(spark, store.outcomes)
    if deltas is None:
        return empty_outcomes(spark)
    latest = latest_rows(deltas, ["experiment_id", "user_id"], "_seq")
    return latest.select(*model.USER_FUNNEL_COLUMNS)


def start_flag_merge(events: DataFrame, store: OutcomeStore, arm_assignments: DataFrame,
                     shoppers: DataFrame):
    """Merges each event micro-batch's stage flags and refreshes the touched shoppers' outcomes."""
    spark = events.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One pass over the batch: kept rows would only make its largest task read more than the files hold.
        flags = model.event_flags(batch.unpersist())
        write_batch(flags, store.flags, batch_id)
        stored = spark.read.parquet(batch_folder(store.flags, batch_id))
        refresh_touched(spark, store, arm_assignments, shoppers, stored, f"events-{batch_id:010d}")
    return (events.select("user_id", "event_name").writeStream.option("checkpointLocation", store.checkpoint("flags"))
            .foreachBatch(per_batch(handle)).trigger(availableNow=True).start())


def start_order_merge(orders: DataFrame, store: OutcomeStore, arm_assignments: DataFrame,
                      shoppers: DataFrame):
    """Merges each order micro-batch's versions and refreshes the touched shoppers' outcomes."""
    spark = orders.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.unpersist(), store.orders, batch_id)
        stored = spark.read.parquet(batch_folder(store.orders, batch_id))
        refresh_touched(spark, store, arm_assignments, shoppers, stored, f"orders-{batch_id:010d}")
    return (orders.select("order_id", "user_id", "revenue", "updated_at").writeStream
            .option("checkpointLocation", store.checkpoint("orders"))
            .foreachBatch(per_batch(handle)).trigger(availableNow=True).start())


def stream_outcomes(events: DataFrame, orders: DataFrame, arm_assignments: DataFrame,
                    shoppers: DataFrame, root: str) -> DataFrame:
    """Consumes the event stream, then the order stream, to their current end; returns the outcome table.

    The two streams run one after the other so that every refresh sees all
    batches committed before it.
    """
    spark = events.sparkSession
    store = OutcomeStore(root)
    run_to_end(start_flag_merge(events, store, arm_assignments, shoppers))
    run_to_end(start_order_merge(orders, store, arm_assignments, shoppers))
    return current_outcomes(spark, store)


def stream_funnel_summary(events: DataFrame, orders: DataFrame, arm_assignments: DataFrame,
                          shoppers: DataFrame, root: str) -> DataFrame:
    """Consumes both streams and returns the funnel summary stored batch by batch."""
    stream_outcomes(events, orders, arm_assignments, shoppers, root)
    return current_funnel_summary(events.sparkSession, OutcomeStore(root))
