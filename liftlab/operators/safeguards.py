"""Checks that guard a launch decision against misreadings: experiments that influence each other, slower
collection of one arm's events, order values, and lifts of single segments found by testing many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.functions.times import parse_plausible_time, utc_date
from liftlab.operators.inference import is_control, is_treatment, is_two_arm
from liftlab.operators.joins import join_busy
from liftlab.operators.versions import first_receipts

ARMS = ("control", "treatment")
LATENCY_PERCENTILES = (50, 95)
# The rank of an estimated percentile is off by at most one in this many rows.
LATENCY_ACCURACY = 10_000
DISCOVERY_RATE = 0.05


def _z_columns(difference: str, error: str) -> list:
    """z_score (0 without an error) and p_value of a difference column."""
    z = F.when(F.col(error) == 0, 0.0).otherwise(F.try_divide(difference, error))
    return [z.alias("z_score"), stats.normal_two_sided_p(z).alias("p_value")]


def experiment_interaction(uf: DataFrame) -> DataFrame:
    """For every two experiments that share shoppers, whether the lift of one depends on the arm of the other.

    A shopper has at most one row per experiment, so the pairs per shopper are
    bounded by the number of experiments.
    """
    own = F.sort_array(F.collect_list(F.struct("experiment_id", (F.col("variant") == "treatment").alias("treated"), "purchased")))
    shoppers = uf.where(is_two_arm()).groupBy("user_id").agg(own.alias("rows")).where(F.size("rows") > 1)
    pairs = shoppers.select("rows", F.explode("rows").alias("a")).select("a", F.explode("rows").alias("b")).where(
        "a.experiment_id < b.experiment_id")
    cells = {(a, b): F.col("a.treated").eqNullSafe(bool(a)) & F.col("b.treated").eqNullSafe(bool(b)) for a in (0, 1) for b in (0, 1)}
    counts = pairs.groupBy(F.col("a.experiment_id").alias("experiment_a"), F.col("b.experiment_id").alias("experiment_b")).agg(
        F.count("*").alias("users"),
        *[F.avg(F.when(cell, F.col("a.purchased"))).alias(f"rate{a}{b}") for (a, b), cell in cells.items()],
        *[F.nullif(F.count_if(cell), F.lit(0)).alias(f"n{a}{b}") for (a, b), cell in cells.items()])
    # A rate or count of an empty cell is null, and so is all that needs it.
    variance = sum((F.col(f"rate{a}{b}") * (1 - F.col(f"rate{a}{b}")) / F.col(f"n{a}{b}") for a, b in cells), F.lit(0.0))
    lifts = counts.select(
        "experiment_a", "experiment_b", "users", (F.col("rate10") - F.col("rate00")).alias("lift_in_control"),
        (F.col("rate11") - F.col("rate01")).alias("lift_in_treatment"), F.sqrt(variance).alias("standard_error"))
    lifts = lifts.withColumn("interaction", F.col("lift_in_treatment") - F.col("lift_in_control"))
    return lifts.select("experiment_a", "experiment_b", "users", "lift_in_control", "lift_in_treatment", "interaction",
                        "standard_error", *_z_columns("interaction", "standard_error"))


def order_value_test(uf: DataFrame) -> DataFrame:
    """Per experiment, whether treatment changed revenue per purchaser (average order value).

    The number of purchasers varies as well as their revenue, so the variance
    is that of a ratio of two sums.
    """
    revenue, bought = F.col("revenue").cast("double"), F.col("purchased").cast("double")
    sums = []
    for arm, own in (("control", is_control()), ("treatment", is_treatment())):
        r, b = F.when(own, revenue), F.when(own, bought)
        sums += [F.nullif(F.sum(b), F.lit(0.0)).alias(f"{arm}_purchasers"), F.count(b).alias(f"{arm}_n"),
                 F.avg(r).alias(f"{arm}_r"), F.avg(b).alias(f"{arm}_b"), F.var_pop(r).alias(f"{arm}_vr"),
                 F.var_pop(b).alias(f"{arm}_vb"), F.covar_pop(r, b).alias(f"{arm}_c")]
    g = uf.groupBy("experiment_id").agg(*sums)

    def value(arm: str):
        return F.col(f"{arm}_r") * F.col(f"{arm}_n") / F.col(f"{arm}_purchasers")

    def variance(arm: str):
        # Residuals revenue - value * purchased have mean 0, so their sum of squares is n times their variance.
        a = value(arm)
        spread = F.col(f"{arm}_vr") - 2 * a * F.col(f"{arm}_c") + a * a * F.col(f"{arm}_vb")
        return F.greatest(F.lit(0.0), spread) * F.col(f"{arm}_n") / (F.col(f"{arm}_purchasers") * F.col(f"{arm}_purchasers"))

    difference = value("treatment") - value("control")
    # greatest() skips nulls; an arm without purchasers has no error.
    error = F.when(difference.isNotNull(), F.sqrt(variance("control") + variance("treatment")))
    g = g.select("experiment_id", *[value(arm).alias(f"{arm}_value") for arm in ARMS],
                 difference.alias("diff"), error.alias("standard_error"))
    margin = stats.WALD_MULTIPLIER * F.col("standard_error")
    return g.select("*", *_z_columns("diff", "standard_error"), (F.col("diff") - margin).alias("ci_low"),
                    (F.col("diff") + margin).alias("ci_high"))


def delivery_latency_guardrail(uf: DataFrame, funnel_events: DataFrame) -> DataFrame:
    """Per experiment, event day and percentile, how long each arm's events take to reach the collector.

    Percentiles come from quantile sketches, which are merged across tasks, so
    no day's delays are gathered or sorted.
    """
    events = first_receipts(funnel_events.select("event_id", "received_at", "user_id", "event_at")).where("user_id is not null").select(
        "user_id", "received_at", parse_plausible_time("event_at").alias("at")).where("at is not null").select(
        "user_id", utc_date("at").alias("event_date"),
        ((F.unix_micros("received_at") - F.unix_micros("at")) / F.lit(1_000_000.0)).alias("delay"))
    rows = join_busy(events, uf.where(is_two_arm()).select("experiment_id", "user_id", "variant"), "user_id")
    shares = F.array(*[F.lit(p / 100) for p in LATENCY_PERCENTILES])
    delays = [F.when(own, F.col("delay")) for own in (is_control(), is_treatment())]
    days = rows.groupBy("experiment_id", "event_date").agg(
        *[F.count(delay).alias(f"{arm}_events") for arm, delay in zip(ARMS, delays)],
        *[F.percentile_approx(delay, shares, LATENCY_ACCURACY).alias(f"{arm}_sketched") for arm, delay in zip(ARMS, delays)])
    percentiles = F.posexplode(F.array(*[F.lit(p) for p in LATENCY_PERCENTILES])).alias("i", "percentile")
    return days.select("*", percentiles).select(
        "experiment_id", "event_date", "percentile", *[f"{arm}_events" for arm in ARMS],
        *[F.col(f"{arm}_sketched")[F.col("i")].alias(f"{arm}_seconds") for arm in ARMS]).withColumn(
        "seconds_diff", F.col("treatment_seconds") - F.col("control_seconds"))


def segment_discoveries(segments: DataFrame) -> DataFrame:
    """Per experiment, the segments that still show a lift once it is allowed for that many were tested.

    `segments` is readouts.segment_significance. The p-values of an experiment
    are adjusted for the false-discovery rate (Benjamini and Hochberg).
    Diagnostic only: no segment is a shipping decision.
    """
    tested = Window.partitionBy("experiment_id")
    # Range frames hold all equal p-values, so they share a rank.
    up_to_own = tested.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_own = tested.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = F.col("p_value") * (F.count("p_value").over(tested) / F.nullif(F.count("p_value").over(up_to_own), F.lit(0)))
    adjusted = F.when(F.col("p_value").isNotNull(), F.min("scaled").over(from_own))
    return segments.select("experiment_id", "dimension", "segment", "p_value", scaled.alias("scaled")).select(
        "experiment_id", "dimension", "segment", "p_value", adjusted.alias("adjusted_p_value")).withColumn(
        "discovered", F.coalesce(F.col("adjusted_p_value") < DISCOVERY_RATE, F.lit(False)))
