"""What shoppers do before and after they are assigned: conversion over time, return visits, exposure, earlier activity.

The operators take the known assigned shoppers (model.assigned_profiles) and
the raw events. Events are first reduced to what matters per shopper and UTC
day. A day's earliest and latest event tell exactly in which 24-hour or weekly
window after an assignment its events fall, because at most one window border
lies between them. So even an account with a tenth of all events meets its
assignments as a few rows. Since every shopper with events keeps at least one
row (without a time if nothing matters), joining them also leaves out assigned
shoppers without events, as the outcome model does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.functions.times import MICROS_PER_DAY, parse_plausible_time, plausible, utc_date
from liftlab.operators.inference import is_control, is_treatment
from liftlab.operators.joins import join_busy
from liftlab.operators.versions import first_receipts

# Stages whose first event after the assignment exposes a shopper to a change.
EXPOSURE_STAGES = ("session_start", "product_view", "add_to_cart", "begin_checkout")


def end_of_observation(funnel_events: DataFrame) -> Column:
    """The greatest plausible event time that isn't later than its own arrival, as a scalar."""
    at = parse_plausible_time("event_at")
    return funnel_events.select(at.alias("at"), "received_at").where("at <= received_at").agg(F.max("at")).scalar()


def _daily_span(funnel_events: DataFrame, at: Column) -> DataFrame:
    """Per shopper and UTC day of `at`, its earliest and latest value; one row with nulls for events without it."""
    times = funnel_events.where("user_id is not null").select("user_id", at.alias("at"))
    return times.groupBy("user_id", utc_date("at").alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))


def _windows_since(start: Column, at: Column, days: int) -> Column:
    """Whole windows of `days` times 24 hours between two times (negative when `at` is earlier)."""
    return F.floor((F.unix_micros(at) - F.unix_micros(start)) / F.lit(days * MICROS_PER_DAY)).cast("int")


def conversion_curve(assigned: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Per experiment, arm and day since assignment, the share of shoppers who have bought by then.

    Kaplan-Meier estimate: a shopper is at risk on the whole days observed so
    far, until the day of the first purchase at or after the assignment.
    """
    is_purchase = F.col("event_name") == "purchase"
    spans = _daily_span(funnel_events, F.when(is_purchase, parse_plausible_time("event_at")))
    start, first, last = F.col("assigned_at"), F.col("first"), F.col("last")
    # Where a purchase day holds the assignment itself, a purchase after it is less than 24 hours away.
    bought = F.when(first >= start, _windows_since(start, first, 1)).when(last >= start, 0)
    shoppers = (assigned.where(plausible(start).isNotNull()).join(spans, "user_id")
                .groupBy("experiment_id", "variant", "user_id", "assigned_at").agg(F.min(bought).alias("bought_on")))
    observed = _windows_since(start, end_of_observation(funnel_events), 1)
    last_day = F.least(F.col("bought_on"), F.col("observed") - 1)
    ends = (shoppers.withColumn("observed", observed).where("observed > 0")
            .groupBy("experiment_id", "variant", last_day.alias("last_day"))
            .agg(F.count("*").alias("shoppers"), F.count_if(F.col("bought_on") < F.col("observed")).alias("buyers")))
    days = (ends.withColumn("day", F.explode(F.sequence(F.lit(0), F.col("last_day"))))
            .groupBy("experiment_id", "variant", "day").agg(
                F.sum("shoppers").alias("at_risk"),
                F.sum(F.when(F.col("day") == F.col("last_day"), F.col("buyers")).otherwise(0)).alias("buyers")))
    so_far = Window.partitionBy("experiment_id", "variant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("experiment_id", "variant", "day", "at_risk", "buyers",
                       (1 - F.product(1 - F.col("buyers") / F.col("at_risk")).over(so_far)).alias("converted_share"))


def weekly_retention(assigned: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Per experiment, arm and week since assignment, the share of the shoppers observed in it who had any event."""
    spans = _daily_span(funnel_events, parse_plausible_time("event_at"))
    start = F.col("assigned_at")
    weeks = F.array(_windows_since(start, F.col("first"), 7), _windows_since(start, F.col("last"), 7))
    # At most one element per week and shopper is kept.
    shoppers = (assigned.where(plausible(start).isNotNull()).join(spans, "user_id")
                .select("experiment_id", "variant", "user_id", "assigned_at", F.explode(weeks).alias("week"))
                .groupBy("experiment_id", "variant", "user_id", "assigned_at").agg(F.collect_set("week").alias("active")))
    observed = _windows_since(start, end_of_observation(funnel_events), 7)
    return (shoppers.withColumn("observed", observed).where("observed > 0")
            .select("experiment_id", "variant", "active", F.explode(F.sequence(F.lit(0), F.col("observed") - 1)).alias("week"))
            .groupBy("experiment_id", "variant", "week").agg(
                F.count("*").alias("observed"), F.count_if(F.array_contains("active", F.col("week"))).alias("active"))
            .withColumn("active_share", F.col("active") / F.col("observed")))


def exposed_lift(assigned: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Per experiment and stage, the lift among shoppers who reached the stage after assignment.

    A shopper converts with a purchase at or after the first such event.
    reach_p_value tests whether the arms reach the stage equally often.
    """
    names = F.when(F.col("event_name").isin(*EXPOSURE_STAGES, "purchase"), F.col("event_name"))
    at = parse_plausible_time("event_at")
    times = (funnel_events.where("user_id is not null")
             .select("user_id", names.alias("name"), F.when(names.isNotNull(), at).alias("at")).distinct())
    # Grouping by one struct deals the rows anew after map-side aggregation: see join_busy.
    after = F.col("at") >= F.col("row.assigned_at")
    first = [F.min(F.when((F.col("name") == stage) & after, F.col("at"))).alias(stage) for stage in EXPOSURE_STAGES]
    shoppers = (join_busy(times, assigned, "user_id")
                .select(F.struct("experiment_id", "user_id", "variant", "assigned_at").alias("row"), "name", "at")
                .groupBy("row").agg(*first, F.max(F.when(F.col("name") == "purchase", F.col("at"))).alias("purchase"))
                .select("row.*", *EXPOSURE_STAGES, "purchase"))
    counts = []
    for arm, own in (("control", is_control()), ("treatment", is_treatment())):
        own = own & F.col("assigned_at").isNotNull()
        counts.append(F.count_if(own).alias(f"{arm}_users"))
        for stage in EXPOSURE_STAGES:
            counts += [F.count_if(own & F.col(stage).isNotNull()).alias(f"{stage}_{arm}_exposed"),
                       F.count_if(own & (F.col("purchase") >= F.col(stage))).alias(f"{stage}_{arm}_conversions")]
    columns = ("control_exposed", "control_conversions", "treatment_exposed", "treatment_conversions")
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), *[F.col(f"{stage}_{c}").alias(c) for c in columns])
                       for stage in EXPOSURE_STAGES])
    table = shoppers.groupBy("experiment_id").agg(*counts).select(
        "experiment_id", "control_users", "treatment_users", F.inline(stages))
    test = stats.two_proportion(*[F.col(c) for c in columns])
    reach = stats.two_proportion(F.col("control_users"), F.col("control_exposed"),
                                 F.col("treatment_users"), F.col("treatment_exposed"))
    return table.select("experiment_id", "stage", *columns,
                        *[test[c].alias(c) for c in ("absolute_lift", "z_score", "p_value", "ci_low", "ci_high")],
                        reach["p_value"].alias("reach_p_value"))


def earlier_events(assigned: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Per experiment and shopper with any, the number of distinct events strictly before the assignment."""
    times = (first_receipts(funnel_events.select("event_id", "received_at", "user_id", "event_at"))
             .where("user_id is not null").select("user_id", parse_plausible_time("event_at").alias("at"))
             .where("at is not null").groupBy("user_id", "at").agg(F.count("*").alias("events")))
    rows = assigned.select("experiment_id", "user_id", "assigned_at")
    return (join_busy(times, rows, "user_id").where("at < assigned_at")
            .groupBy(F.struct("experiment_id", "user_id").alias("row")).agg(F.sum("events").alias("earlier_events"))
            .select("row.*", "earlier_events"))


def activity_adjusted_lift(uf: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per experiment, the conversion lift corrected for how active shoppers were before assignment.

    Part of the difference between arms is chance: one arm got shoppers who were
    busier all along. Subtracting theta times the earlier activity removes
    that part, and never widens the interval. `earlier` is earlier_events.
    """
    rows = uf.select("experiment_id", "user_id", "variant", "purchased").join(earlier, ["experiment_id", "user_id"], "left")
    x, y = F.coalesce("earlier_events", F.lit(0)).cast("double"), F.col("purchased").cast("double")
    moments = []
    for arm, own in (("c", is_control()), ("t", is_treatment())):
        ax, ay = F.when(own, x), F.when(own, y)
        # An empty arm has a null count, which makes all statistics null.
        moments += [F.nullif(F.count(ay), F.lit(0)).alias(f"n{arm}"), F.avg(ax).alias(f"x{arm}"), F.avg(ay).alias(f"y{arm}"),
                    F.var_pop(ax).alias(f"vx{arm}"), F.var_pop(ay).alias(f"vy{arm}"), F.covar_pop(ax, ay).alias(f"c{arm}")]
    nc, nt, theta = F.col("nc"), F.col("nt"), F.col("theta")
    spread = F.col("vxc") / nc + F.col("vxt") / nt
    m = rows.groupBy("experiment_id").agg(*moments).withColumn(
        "theta", F.when(spread > 0, (F.col("cc") / nc + F.col("ct") / nt) / spread).when(spread == 0, 0.0))
    left = [F.greatest(F.lit(0.0), F.col(f"vy{a}") - 2 * theta * F.col(f"c{a}") + theta * theta * F.col(f"vx{a}")) / n
            for a, n in (("c", nc), ("t", nt))]
    lift = F.col("yt") - F.col("yc")
    m = m.select("experiment_id", lift.alias("absolute_lift"), "theta",
                 (lift - theta * (F.col("xt") - F.col("xc"))).alias("adjusted_lift"),
                 F.sqrt(left[0] + left[1]).alias("standard_error"))
    margin = stats.WALD_MULTIPLIER * F.col("standard_error")
    return m.withColumn("ci_low", F.col("adjusted_lift") - margin).withColumn("ci_high", F.col("adjusted_lift") + margin)
