"""Declared schemas of the five raw tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

EXPERIMENT_CATALOG = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("arms", T.ArrayType(T.StringType())),
    T.StructField("arm_shares", T.ArrayType(T.DoubleType())),
    T.StructField("planned_mde", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("starts_at", T.TimestampType()),
    T.StructField("ends_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("owner_team", T.StringType()),
])

SHOPPERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_at", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ARM_ASSIGNMENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("assigned_at", T.StringType()),
])

FUNNEL_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_at", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_agent", T.StringType()),
])

CHECKOUT_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ordered_at", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "experiment_catalog": EXPERIMENT_CATALOG,
    "shoppers": SHOPPERS,
    "arm_assignments": ARM_ASSIGNMENTS,
    "funnel_events": FUNNEL_EVENTS,
    "checkout_orders": CHECKOUT_ORDERS,
}

# Time text columns converted to UTC timestamps when tables are stored.
TIME_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "experiment_catalog": (),
    "shoppers": ("signup_at",),
    "arm_assignments": ("assigned_at",),
    "funnel_events": ("event_at",),
    "checkout_orders": ("ordered_at",),
}

# Single-column keys of the keyed tables.
TABLE_KEYS: dict[str, str] = {
    "experiment_catalog": "experiment_id",
    "shoppers": "user_id",
    "funnel_events": "event_id",
    "checkout_orders": "order_id",
}

MONEY = T.DecimalType(18, 2)
