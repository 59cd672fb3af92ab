"""The review of an experiment before launch.

A significant lift alone doesn't justify a launch: the split may have failed,
one arm may log less, bots or refunds may explain the result, or it may fade.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators import diagnostics, followups, inference, model
from liftlab.session import materialize, run_concurrently
from liftlab.sources.tables import RawTables

# A guardrail fails when harm is this unlikely to be chance.
HARM_ALPHA = 0.01


def experiment_review(raw: RawTables, folder: str) -> DataFrame:
    """Per experiment, its recommendation, five checks, and the recommendation that survives them.

    The figures behind each check are stored under `folder`, one table per
    check. A check without figures isn't passed.
    """
    uf = materialize(model.user_funnel_of(raw), os.path.join(folder, "user_funnel"))
    figures = {
        "decision": inference.decision(inference.arm_counts(uf), raw.experiment_catalog),
        "assignment_balance": followups.assignment_balance(raw.arm_assignments, raw.funnel_events, raw.experiment_catalog),
        "bot_filtered_decision": diagnostics.bot_filtered_decision(
            raw.arm_assignments, raw.shoppers, raw.funnel_events, raw.checkout_orders, raw.experiment_catalog),
        "refund_rate": inference.guardrail_refund_rate(uf, diagnostics.orders_per_buyer(raw.checkout_orders)),
        "novelty_decay": inference.novelty_decay_test(uf),
    }
    stored = run_concurrently({name: (lambda n=name, d=df: materialize(d, os.path.join(folder, "figures", n)))
                               for name, df in figures.items()})
    return reviewed(**stored)


def reviewed(decision: DataFrame, assignment_balance: DataFrame, bot_filtered_decision: DataFrame,
             refund_rate: DataFrame, novelty_decay: DataFrame) -> DataFrame:
    """The verdict from the figures of all checks (tables with one row per experiment)."""
    unlikely = F.col("p_value") < HARM_ALPHA
    checks = [
        assignment_balance.select("experiment_id", F.col("passed").alias("split_ok"),
                                  (F.col("silent_p_value") >= HARM_ALPHA).alias("activity_ok")),
        bot_filtered_decision.select("experiment_id", F.col("recommendation").alias("without_bots")),
        refund_rate.select("experiment_id", ((F.col("rate_diff") <= 0) | ~unlikely).alias("refunds_ok")),
        novelty_decay.select("experiment_id", ((F.col("slope_per_week") >= 0) | ~unlikely).alias("novelty_ok")),
    ]
    rows = decision.select("experiment_id", "recommendation")
    for check in checks:
        rows = rows.join(check, "experiment_id", "left")
    rows = rows.withColumn("bots_ok", F.col("without_bots") == F.col("recommendation"))
    names = ("split_ok", "activity_ok", "bots_ok", "refunds_ok", "novelty_ok")
    rows = rows.select("experiment_id", "recommendation", *[F.coalesce(c, F.lit(False)).alias(c) for c in names])
    ship = (F.col("recommendation") == inference.SHIP)
    for c in names:
        ship = ship & F.col(c)
    return rows.withColumn("reviewed_recommendation", F.when(ship, inference.SHIP).otherwise(inference.HOLD))
