"""Visits and their order: missing stages, the visit behind an order, and what shoppers do next.

An account can own a large share of all visits, and one visit a large share of
all events. Steps that need rows in time order therefore sort them per hour,
and carry one row per hour over to the next, so no task sorts all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions.ratios import percent
from liftlab.functions.times import parse_plausible_time, parse_time, utc_date, utc_hour
from liftlab.operators.sessions import SESSION_STAGES
from liftlab.operators.versions import current_orders, first_receipts
from liftlab.sources.schemas import MONEY


def tracking_gaps(uf: DataFrame, visits: DataFrame) -> DataFrame:
    """Per experiment, arm, day and stage, how many visits with a later stage lack this one.

    `visits` is sessions.session_funnel. A visit's stages are the bits of a
    number, so a shopper has at most 31 kinds of visits a day.
    """
    stages = sum((F.col(flag) * F.lit(1 << i) for i, (_, flag) in enumerate(SESSION_STAGES)), F.lit(0))
    kinds = (visits.where("user_id is not null and first_event_at is not null")
             .groupBy("user_id", utc_date("first_event_at").alias("visit_date"), stages.alias("stages"))
             .agg(F.count("*").alias("visits")).where("stages > 0"))
    arms = uf.select("experiment_id", "user_id", "variant")
    per_day = (kinds.join(arms, "user_id").groupBy("experiment_id", "variant", "visit_date", "stages")
               .agg(F.sum("visits").alias("visits")))
    position = F.array(*[F.struct(F.lit(i).alias("bit"), F.lit(name).alias("stage"))
                         for i, (name, _) in enumerate(SESSION_STAGES[:-1])])
    rows = per_day.select("experiment_id", "variant", "visit_date", "stages", "visits", F.inline(position))
    has_later = F.expr("shiftright(stages, bit + 1) > 0")
    lacks = F.expr("(shiftright(stages, bit) & 1) = 0")
    return (rows.where(has_later).groupBy("experiment_id", "variant", "visit_date", "stage")
            .agg(F.sum("visits").alias("later_visits"),
                 F.coalesce(F.sum(F.when(lacks, F.col("visits"))), F.lit(0)).alias("missing"))
            .withColumn("missing_pct", percent("missing", "later_visits")))


def order_visit_credit(checkout_orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Every current order with the buyer's last visit that began at or before it.

    `visits` is sessions.session_funnel. Visits that begin at the same time
    rank by session_id. All of an hour's visits and orders of a shopper are
    put in order together; across hours only each hour's last visit counts.
    """
    orders = current_orders(checkout_orders.select("order_id", "user_id", "ordered_at", "revenue", "updated_at")).select(
        "order_id", "user_id", parse_time("ordered_at").alias("at"), F.col("revenue").cast(MONEY).alias("revenue"))
    visit = F.struct(F.col("first_event_at").alias("visit_started_at"), "session_id", F.col("purchased").alias("visit_purchased"))
    visits = visits.where("user_id is not null and first_event_at is not null").select(
        "user_id", F.col("first_event_at").alias("at"), visit.alias("visit"))
    both = visits.withColumn("order", F.lit(None).cast("struct<order_id: string, revenue: decimal(18,2)>")).unionByName(
        orders.where("at is not null").select("user_id", "at", F.struct("order_id", "revenue").alias("order")),
        allowMissingColumns=True).withColumn("hour", utc_hour("at"))
    within = Window.partitionBy("user_id", "hour").orderBy("at", F.col("order").isNotNull(), "visit.session_id").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = both.withColumn("visit", F.last("visit", ignorenulls=True).over(within)).where("order is not null")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shopper and hour with a visit or an order.
    hours = both.groupBy("user_id", "hour").agg(F.max("visit").alias("latest")).select(
        "user_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    credited = placed.join(hours, ["user_id", "hour"]).select(
        "order.order_id", "user_id", F.col("at").alias("ordered_at"), "order.revenue",
        F.coalesce("visit", "before").alias("visit"))
    untimed = orders.where("at is null").select("order_id", "user_id", F.col("at").alias("ordered_at"), "revenue")
    return credited.unionByName(untimed, allowMissingColumns=True).select(
        "order_id", "user_id", "ordered_at", "revenue", "visit.session_id", "visit.visit_started_at", "visit.visit_purchased")


def visit_next_steps(uf: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Per experiment and arm, which event follows each kind of event in a visit, and how often none does.

    Events without a time or name follow nothing, but may name the visit's
    shopper. They are kept under their hour of receipt, after the others.
    """
    at = F.when(F.col("event_name").isNotNull(), parse_plausible_time("event_at"))
    events = first_receipts(funnel_events.select("event_id", "received_at", "session_id", "user_id", "event_name", at.alias("at")))
    rows = events.select("session_id", "user_id", "event_id", "at", F.when(F.col("at").isNotNull(), F.col("event_name")).alias("event_name"),
                         utc_hour(F.coalesce("at", "received_at")).alias("hour"))
    within = Window.partitionBy("session_id", "hour").orderBy(F.col("at").isNull(), "at", "event_id")
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = rows.select("session_id", "hour", "event_name", F.lead("event_name").over(within).alias("next"),
                        F.first("event_name").over(whole).alias("first"), F.min("user_id").over(whole).alias("user_id"))
    # The last event of an hour is followed by the first one of the visit's next hour with events: from the latest
    # hour back, an hour's last event comes before the hour's other rows and looks at the rows already passed.
    back = Window.partitionBy("session_id").orderBy(F.desc("hour"), F.col("next").isNotNull(), F.col("event_name").isNull())
    following = F.last("first", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    owner = F.min("user_id").over(back.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = (steps.groupBy("session_id", "hour", "event_name", "next", "first", "user_id").agg(F.count("*").alias("times"))
               .select("event_name", F.coalesce("next", following).alias("next_event_name"), owner.alias("user_id"), "times")
               .where("event_name is not null and user_id is not null")
               .groupBy("user_id", "event_name", "next_event_name").agg(F.sum("times").alias("times")))
    arms = uf.select("experiment_id", "user_id", "variant")
    totals = (counted.join(arms, "user_id").groupBy("experiment_id", "variant", "event_name", "next_event_name")
              .agg(F.sum("times").alias("times")))
    every = Window.partitionBy("experiment_id", "variant", "event_name")
    return totals.withColumn("share_pct", percent("times", F.sum("times").over(every)))
