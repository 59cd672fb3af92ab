"""Funnel, conversion and revenue summaries over user_funnel rows.

Every summary is one grouped aggregation of the outcome rows; null keys form
their own groups. Percentages and per-user money are rounded half up from the
exact integer ratio (see liftlab.functions.ratios). Ordered outputs sort
ascending with nulls first as the last step of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.ratios import money_ratio, percent, rounded_ratio
from liftlab.functions.times import utc_date
from liftlab.sources.schemas import MONEY


def _counts(uf: DataFrame, keys: Sequence[str]) -> DataFrame:
    return uf.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("purchased").cast("long").alias("purchasers"),
        F.sum("revenue").alias("revenue"),
    )


def funnel_summary(uf: DataFrame) -> DataFrame:
    """Per experiment and arm: stage reach counts and three step-through percentages."""
    g = uf.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed_product").cast("long").alias("product_views"),
        F.sum("added_to_cart").cast("long").alias("carts"),
        F.sum("purchased").cast("long").alias("purchases"),
    )
    return g.select(
        "experiment_id", "variant", "sessions", "product_views", "carts", "purchases",
        percent("product_views", "sessions").alias("session_to_view_pct"),
        percent("carts", "product_views").alias("view_to_cart_pct"),
        percent("purchases", "carts").alias("cart_to_purchase_pct"),
    )


def experiment_summary(uf: DataFrame) -> DataFrame:
    """Per experiment and arm: users, purchasers, conversion, revenue and per-head values."""
    g = _counts(uf, ["experiment_id", "variant"])
    return g.select(
        "experiment_id", "variant", "users", "purchasers",
        rounded_ratio("purchasers", "users", 4).alias("conversion_rate"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        money_ratio("revenue", "users").alias("revenue_per_user"),
        money_ratio("revenue", "purchasers").alias("average_order_value"),
    )


def segment_metrics(uf: DataFrame, by: Sequence[str], users_name: str = "users") -> DataFrame:
    """Per experiment, the `by` columns and arm: users, purchasers, conversion %, revenue per user.

    Rows come back ordered by experiment_id, the `by` columns and variant,
    ascending with nulls first.
    """
    keys = ["experiment_id", *by, "variant"]
    g = _counts(uf, keys)
    return g.select(
        *keys,
        F.col("users").alias(users_name),
        "purchasers",
        percent("purchasers", "users").alias("conversion_pct"),
        money_ratio("revenue", "users").alias("revenue_per_user"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def segment_results(uf: DataFrame) -> DataFrame:
    """Per experiment, device and arm."""
    return segment_metrics(uf, ["device"])


def acquisition_results(uf: DataFrame) -> DataFrame:
    """Per experiment, acquisition channel and arm."""
    return segment_metrics(uf, ["acquisition_channel"])


def country_results(uf: DataFrame) -> DataFrame:
    """Per experiment, country and arm."""
    return segment_metrics(uf, ["country"])


def with_experiment_date(uf: DataFrame) -> DataFrame:
    """Adds experiment_date, the UTC calendar date of assigned_at."""
    return uf.withColumn("experiment_date", utc_date("assigned_at"))


def daily_experiment_results(uf: DataFrame) -> DataFrame:
    """Per experiment, assignment date (UTC) and arm, with lifetime outcomes."""
    return segment_metrics(with_experiment_date(uf), ["experiment_date"], users_name="assigned_users")


def segment_explorer(uf: DataFrame) -> DataFrame:
    """Device cuts, channel cuts and all users per experiment and arm, in one long table.

    One grouping-sets aggregation: grouping_id tells a total from a null
    segment, so a null device and the 'All users' row stay distinct.
    """
    g = (uf.groupingSets(
            [["experiment_id", "variant", "device"],
             ["experiment_id", "variant", "acquisition_channel"],
             ["experiment_id", "variant"]],
            "experiment_id", "variant", "device", "acquisition_channel")
         .agg(F.count(F.lit(1)).alias("users"),
              F.sum("purchased").cast("long").alias("purchasers"),
              F.sum("revenue").alias("revenue"),
              F.grouping("device").alias("_gd"),
              F.grouping("acquisition_channel").alias("_gc")))
    dimension = (F.when(F.col("_gd") == 0, F.lit("device"))
                 .when(F.col("_gc") == 0, F.lit("acquisition_channel"))
                 .otherwise(F.lit("all")))
    segment = (F.when(F.col("_gd") == 0, F.col("device"))
               .when(F.col("_gc") == 0, F.col("acquisition_channel"))
               .otherwise(F.lit("All users")))
    return g.select(
        "experiment_id", dimension.alias("dimension"), segment.alias("segment"), "variant",
        "users", "purchasers",
        percent("purchasers", "users").alias("conversion_pct"),
        money_ratio("revenue", "users").alias("revenue_per_user"),
    )


def segment_cube(uf: DataFrame) -> DataFrame:
    """Every subset of device, channel and country per experiment and arm (a cube)."""
    cube = (uf.groupingSets(
                [["experiment_id", "variant", *subset] for subset in _subsets(
                    ("device", "acquisition_channel", "country"))],
                "experiment_id", "variant", "device", "acquisition_channel", "country")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("purchased").cast("long").alias("purchasers"),
                 F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.grouping("device").alias("_gd"),
                 F.grouping("acquisition_channel").alias("_gc"),
                 F.grouping("country").alias("_gn")))
    return cube.select(
        "experiment_id", "variant",
        (F.col("_gd") == 0).alias("by_device"),
        (F.col("_gc") == 0).alias("by_channel"),
        (F.col("_gn") == 0).alias("by_country"),
        "device", "acquisition_channel", "country", "users", "purchasers", "revenue",
    )


def _subsets(cols: Sequence[str]) -> list[list[str]]:
    out: list[list[str]] = []
    for mask in range(1 << len(cols)):
        out.append([c for i, c in enumerate(cols) if mask & (1 << i)])
    return out
