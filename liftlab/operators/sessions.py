"""Visit-level funnels built from de-duplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import parse_plausible_time, parse_time
from liftlab.operators.joins import join_busy
from liftlab.operators.versions import first_receipts

# Visit stage events and the flag each one sets.
SESSION_STAGES: tuple[tuple[str, str], ...] = (
    ("session_start", "started_session"),
    ("product_view", "viewed_product"),
    ("add_to_cart", "added_to_cart"),
    ("begin_checkout", "began_checkout"),
    ("purchase", "purchased"),
)

# Steps of the strict in-order funnel, step 1 to 4.
ORDERED_STEPS = ("product_view", "add_to_cart", "begin_checkout", "purchase")


def session_funnel(funnel_events: DataFrame) -> DataFrame:
    """Per visit: shopper, distinct events, stage flags and first/last plausible event time."""
    ev = first_receipts(funnel_events.select("event_id", "received_at", "session_id", "user_id",
                                             "event_name", "event_at"))
    ts = parse_plausible_time("event_at")
    flags = [F.max(F.col("event_name").eqNullSafe(F.lit(name)).cast("int")).alias(flag)
             for name, flag in SESSION_STAGES]
    return (ev.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("events"), *flags,
                 F.min(ts).alias("first_event_at"), F.max(ts).alias("last_event_at")))


def timed_first_receipts(funnel_events: DataFrame) -> DataFrame:
    """First receipts with a parsed event time: session_id, user_id, event_name, ts."""
    ev = first_receipts(funnel_events.select("event_id", "received_at", "session_id", "user_id",
                                             "event_name", "event_at"))
    return (ev.select("session_id", "user_id", "event_name", parse_time("event_at").alias("ts"))
            .where(F.col("ts").isNotNull()))


def visit_steps(events: DataFrame, steps=ORDERED_STEPS, store=None) -> DataFrame:
    """Per visit: its shopper and the deepest step reached in strict order (0 to len(steps)).

    `events` are timed first receipts (see timed_first_receipts). Step 1 is
    reached at the earliest time of its event; step k+1 at the earliest time
    of its event strictly after step k was reached. Each step is one
    aggregation of that step's events joined to the visits that reached the
    previous step. A visit's events are never gathered into one row, and
    each step's table depends only on the one before it. `store(df, name)`,
    when given, stores each step's table so later steps do not recompute it.
    """
    keep = store or (lambda df, name: df)
    visits = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min(F.when(F.col("event_name") == F.lit(steps[0]), F.col("ts"))).alias("t1"))
    visits = keep(visits, "visits")
    reached = [visits.where(F.col("t1").isNotNull()).select("session_id", F.col("t1").alias("t"))]
    for k, name in enumerate(steps[1:], start=2):
        prev = reached[-1].withColumnRenamed("t", "_prev")
        step_events = events.where(F.col("event_name") == F.lit(name)).select("session_id", "ts")
        reached.append(keep(
            join_busy(step_events, prev, "session_id")
            .where(F.col("ts") > F.col("_prev"))
            .groupBy(F.struct("session_id").alias("visit")).agg(F.min("ts").alias("t"))
            .select("visit.session_id", "t"), f"step{k}"))
    depth = None
    for k, table in enumerate(reached, start=1):
        marked = table.select("session_id", F.lit(k).alias("step"))
        depth = marked if depth is None else depth.unionByName(marked)
    deepest = depth.groupBy("session_id").agg(F.max("step").alias("step"))
    return (visits.select("session_id", "user_id").join(deepest, "session_id", "left")
            .select("session_id", "user_id", F.coalesce("step", F.lit(0)).alias("step")))


def ordered_session_funnel(uf: DataFrame, timed_events: DataFrame, steps=ORDERED_STEPS,
                           store=None) -> DataFrame:
    """Per experiment and arm, visits reaching each step 0..n of the strict in-order funnel.

    `timed_events` are timed first receipts. Visits are first counted per
    (shopper, deepest step), which bounds the rows per shopper by the number
    of steps before meeting user_funnel.
    """
    per_user = (visit_steps(timed_events, steps, store).where(F.col("user_id").isNotNull())
                .groupBy("user_id", "step").agg(F.count(F.lit(1)).alias("_n")))
    arms = uf.select("experiment_id", "user_id", "variant")
    by_depth = (per_user.join(arms, "user_id")
                .groupBy("experiment_id", "variant", "step").agg(F.sum("_n").alias("_n")))
    # Each depth counts towards every step up to it; every step 0..n gets a
    # row (zero when no visit reaches it), and a null variant stays a group.
    spread = by_depth.select(
        "experiment_id", "variant", F.col("step").alias("_depth"), "_n",
        F.explode(F.sequence(F.lit(0), F.lit(len(steps)))).alias("step"))
    return (spread.groupBy("experiment_id", "variant", "step")
            .agg(F.sum(F.when(F.col("_depth") >= F.col("step"), F.col("_n")).otherwise(F.lit(0)))
                 .cast("long").alias("visits"))
            .select("experiment_id", "variant", F.col("step").cast("int").alias("step"), "visits"))
