"""Decisions as they were known at an earlier time.

Assignments, profiles, events and orders all carry the time at which they
became known, so one pass finds, per experiment and shopper, when the shopper
entered the analysis and when the purchase was first known. Any earlier state
follows from these two times, without a copy of the data as of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.inference import arm_counts, decision
from liftlab.operators.model import first_assignments

REPLAYED = ("control_users", "treatment_users", "control_conversions", "treatment_conversions",
            "absolute_lift", "p_value", "srm_passed", "adequately_powered", "recommendation")


def known_outcomes(arm_assignments: DataFrame, shoppers: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Outcome rows with the time since when each is known, and since when its purchase is.

    Columns: experiment_id, user_id, variant, purchased, known_at (null when
    the assignment has no time), purchase_known_at (null without a purchase).
    The rows are those of the outcome model.
    """
    profiles = shoppers.groupBy("user_id").agg(F.min("updated_at").alias("profile_at"))
    active = funnel_events.where("user_id is not null").groupBy("user_id").agg(
        F.min("received_at").alias("event_at"),
        F.min(F.when(F.col("event_name") == "purchase", F.col("received_at"))).alias("purchase_at"))
    known_at = F.when(F.col("assigned_at").isNotNull(), F.greatest("assigned_at", "profile_at", "event_at"))
    return (first_assignments(arm_assignments).join(profiles, "user_id").join(active, "user_id")
            .withColumn("known_at", known_at)
            .select("experiment_id", "user_id", "variant", F.col("purchase_at").isNotNull().cast("int").alias("purchased"),
                    "known_at", F.when(F.col("purchase_at").isNotNull(), F.greatest("known_at", "purchase_at"))
                    .alias("purchase_known_at")))


def fixed_horizon_decision(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per experiment with a planned end, its decision as known then, and whether later data overturned it.

    `outcomes` is known_outcomes. Later rows change only the last two columns.
    """
    ends = catalog.where("ends_at is not null").select("experiment_id", "ends_at")
    rows = outcomes.join(ends, "experiment_id")
    in_time = F.coalesce(F.col("known_at") <= F.col("ends_at"), F.lit(False))
    # Two rows per outcome, as known at the end and as known now, are counted in one pass.
    bought_in_time = F.coalesce(F.col("purchase_known_at") <= F.col("ends_at"), F.lit(False)).cast("int")
    views = F.array(F.struct(F.lit(False).alias("final"), in_time.alias("counts"), bought_in_time.alias("purchased")),
                    F.struct(F.lit(True).alias("final"), F.lit(True).alias("counts"), F.col("purchased").alias("purchased")))
    counts = arm_counts(rows.select("experiment_id", "variant", F.inline(views)).where("counts"), by=["final"])
    columns = [c for c in counts.columns if c not in ("experiment_id", "final")]

    # Experiments without any analysed shopper have two empty arms.
    both = ends.withColumn("final", F.explode(F.array(F.lit(False), F.lit(True))))
    filled = both.join(counts, ["experiment_id", "final"], "left").select(
        "experiment_id", "ends_at", "final", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])
    decided = decision(filled, catalog, carry=["ends_at", "final"])
    final = F.col("final")
    return (decided.groupBy("experiment_id", "ends_at").agg(
        F.max(F.when(~final, F.struct(*REPLAYED))).alias("then"), F.max(F.when(final, F.col("recommendation"))).alias("final_recommendation"))
        .select("experiment_id", "ends_at", "then.*", "final_recommendation",
                (F.col("then.recommendation") != F.col("final_recommendation")).alias("overturned")))
