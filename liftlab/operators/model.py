"""The outcome model: one row per experiment and analysed shopper.

user_funnel = first assignment per (experiment, shopper)
              JOIN current shopper profile
              JOIN per-shopper stage flags (shoppers with at least one event)
              LEFT JOIN per-shopper revenue (0 when no orders)

Events and orders are aggregated to one row per shopper before any join, so
the joins never fan out and a shopper with a huge number of events (a
monitoring account, a bot) is collapsed by map-side aggregation first. All
joins are on user_id; the assignment side is clustered on user_id before its
own de-duplication so that the join does not shuffle it a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import parse_time
from liftlab.operators.versions import current_orders, current_shoppers, earliest_rows
from liftlab.sources.schemas import MONEY

# Funnel stage events and the flag each one sets, in funnel order.
STAGE_FLAGS: tuple[tuple[str, str], ...] = (
    ("session_start", "started_session"),
    ("product_view", "viewed_product"),
    ("add_to_cart", "added_to_cart"),
    ("purchase", "purchased"),
)
FLAG_COLUMNS = tuple(flag for _, flag in STAGE_FLAGS)

USER_FUNNEL_COLUMNS = (
    "experiment_id", "user_id", "acquisition_channel", "device", "country", "variant",
    "assigned_at", *FLAG_COLUMNS, "revenue",
)


def first_assignments(arm_assignments: DataFrame) -> DataFrame:
    """Per (experiment_id, user_id), the earliest parsed assignment.

    Earliest assigned_at first with nulls last, ties to the smallest variant
    with nulls last. Returns experiment_id, user_id, variant, assigned_at.
    """
    parsed = (arm_assignments
              .select("experiment_id", "user_id", "variant",
                      parse_time("assigned_at").alias("assigned_at"))
              .repartition("user_id"))
    order = [F.col("assigned_at").isNull(), F.col("assigned_at"),
             F.col("variant").isNull(), F.col("variant")]
    return earliest_rows(parsed, ["experiment_id", "user_id"], order)


def event_flags(funnel_events: DataFrame, stages=STAGE_FLAGS, extra=()) -> DataFrame:
    """Per non-null user_id, 0/1 flags for ever firing each stage event.

    Names compare exactly; null or unknown names give a row with zeros.
    `extra` per-shopper aggregates ride along in the same pass over events.
    """
    flags = [F.max(F.col("event_name").eqNullSafe(F.lit(name)).cast("int")).alias(flag)
             for name, flag in stages]
    return (funnel_events.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(*flags, *extra))


def user_revenue(checkout_orders: DataFrame) -> DataFrame:
    """Per buyer: number of current orders and their exact total revenue.

    Each order counts once in its latest version, whatever its status; null
    revenue adds nothing, so an all-null buyer totals 0.
    """
    orders = current_orders(checkout_orders.select("order_id", "user_id", "revenue", "updated_at"))
    return (orders.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum(F.col("revenue").cast(MONEY)), F.lit(0)).cast(MONEY).alias("revenue")))


def user_funnel(arm_assignments: DataFrame, shoppers: DataFrame,
                funnel_events: DataFrame, checkout_orders: DataFrame) -> DataFrame:
    """One outcome row per experiment and assigned, known, active shopper."""
    return outcome_rows(arm_assignments, shoppers,
                        event_flags(funnel_events.select("user_id", "event_name")),
                        user_revenue(checkout_orders))


def outcome_rows(arm_assignments: DataFrame, shoppers: DataFrame,
                 flags: DataFrame, revenue: DataFrame, carry=()) -> DataFrame:
    """user_funnel from raw assignments and shoppers plus per-shopper flags and revenue.

    Columns of `flags` named in `carry` are kept at the end.
    """
    assigned = first_assignments(arm_assignments)
    profiles = current_shoppers(
        shoppers.select("user_id", "acquisition_channel", "device", "country", "updated_at")
    ).drop("updated_at")
    revenue = revenue.select("user_id", "revenue")
    joined = (assigned.join(profiles, "user_id")
              .join(flags, "user_id")
              .join(revenue, "user_id", "left"))
    return joined.select(
        *[c for c in USER_FUNNEL_COLUMNS if c != "revenue"],
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"), *carry,
    )


def assigned_profiles(arm_assignments: DataFrame, shoppers: DataFrame) -> DataFrame:
    """First assignments joined to current shopper profiles (unknown shoppers drop out)."""
    profiles = current_shoppers(
        shoppers.select("user_id", "acquisition_channel", "device", "country", "updated_at")
    ).drop("updated_at")
    return first_assignments(arm_assignments).join(profiles, "user_id").select(
        "experiment_id", "user_id", "acquisition_channel", "device", "country", "variant", "assigned_at")


def assigned_active(arm_assignments: DataFrame, shoppers: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """assigned_profiles joined to stage flags: only shoppers with at least one event remain."""
    flags = event_flags(funnel_events.select("user_id", "event_name"))
    return assigned_profiles(arm_assignments, shoppers).join(flags, "user_id").select(
        *[c for c in USER_FUNNEL_COLUMNS if c != "revenue"])


def user_funnel_of(tables) -> DataFrame:
    """user_funnel over a RawTables bundle."""
    return user_funnel(tables.arm_assignments, tables.shoppers,
                       tables.funnel_events, tables.checkout_orders)
