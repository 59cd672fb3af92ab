"""Questions that follow the headline lift: which funnel step moved, was the assignment balanced, do repeated looks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.operators.inference import SRM_THRESHOLD, cumulative_daily_lift, plan_parameters
from liftlab.operators.model import first_assignments

ARMS = ("control", "treatment")
# Step, the flag of the shoppers that can take it (None: all), and the flag of those who do.
STEPS = (("session_to_view", None, "viewed_product"), ("view_to_cart", "viewed_product", "added_to_cart"),
         ("cart_to_purchase", "added_to_cart", "purchased"))


def funnel_step_significance(uf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per experiment and funnel step, a two-proportion test and interval of the step-through rate."""
    counts = []
    for step, before, after in STEPS:
        tried = F.lit(True) if before is None else F.col(before) == 1
        for arm in ARMS:
            own = (F.col("variant") == arm) & tried
            counts += [F.count_if(own).alias(f"{step}_{arm}_users"),
                       F.count_if(own & (F.col(after) == 1)).alias(f"{step}_{arm}_successes")]
    columns = [f"{arm}_{kind}" for arm in ARMS for kind in ("users", "successes")]
    rows = F.array(*[F.struct(F.lit(step).alias("step"), *[F.col(f"{step}_{c}").alias(c) for c in columns])
                     for step, _, _ in STEPS])
    steps = uf.groupBy("experiment_id").agg(*counts).select("experiment_id", F.inline(rows))
    test = stats.two_proportion(*[F.col(c) for c in columns])
    alpha = catalog.select("experiment_id", "alpha")
    return steps.join(alpha, "experiment_id", "left").select(
        "experiment_id", "step", *columns,
        *[test[c].alias(c) for c in ("absolute_lift", "z_score", "p_value", "ci_low", "ci_high")],
        F.coalesce(test["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"))


def assignment_balance(arm_assignments: DataFrame, funnel_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per experiment, all assigned shoppers against the planned split, and the share per arm without any event."""
    active = funnel_events.where("user_id is not null").select("user_id").distinct().withColumn("active", F.lit(True))
    assigned = first_assignments(arm_assignments).join(active, "user_id", "left")
    silent = F.col("active").isNull()
    counts = assigned.groupBy("experiment_id").agg(
        *[F.count_if(F.col("variant") == arm).alias(f"{arm}_assigned") for arm in ARMS],
        *[F.count_if((F.col("variant") == arm) & silent).alias(f"{arm}_silent") for arm in ARMS])
    nc, nt, xc, xt = (F.col(f"{arm}_{kind}") for kind in ("assigned", "silent") for arm in ARMS)
    chi = stats.srm_chi_square(nc, nt, F.col("control_share"))
    p = stats.srm_p_value(chi)
    return counts.join(plan_parameters(catalog), "experiment_id", "left").select(
        "experiment_id", "control_assigned", "treatment_assigned", chi.alias("chi_square"), p.alias("p_value"),
        F.coalesce(p >= SRM_THRESHOLD, F.lit(False)).alias("passed"),
        F.when(nc > 0, xc / nc).alias("control_silent_share"), F.when(nt > 0, xt / nt).alias("treatment_silent_share"),
        stats.two_proportion(nc, xc, nt, xt)["p_value"].alias("silent_p_value"))


def sequential_lift_bound(uf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per experiment and assignment date, a lift interval that holds however often it is looked at.

    The half-width is that of the normal-mixture confidence sequence, with the
    planned minimum effect as the scale of the mixture.
    """
    plan = catalog.select("experiment_id", "alpha", (F.col("planned_mde") * F.col("planned_mde")).alias("t"))
    nc, xc, nt, xt = (F.col(c).cast("double") for c in (
        "control_users", "control_conversions", "treatment_users", "treatment_conversions"))
    pooled = F.when((nc > 0) & (nt > 0), (xc + xt) / (nc + nt))
    days = cumulative_daily_lift(uf).join(plan, "experiment_id", "left").withColumn(
        "v", F.when(pooled.isNotNull(), pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), nc) + F.try_divide(F.lit(1.0), nt))))
    v, t = F.col("v"), F.col("t")
    width = F.when((v > 0) & (t > 0), F.sqrt(v * (v + t) / t * (F.log((v + t) / v) + 2 * F.log(1 / F.col("alpha")))))
    days = days.withColumn("bound", width)
    so_far = Window.partitionBy("experiment_id").orderBy("experiment_date")
    lift = F.col("absolute_lift")
    return days.select(
        "experiment_id", "experiment_date", "absolute_lift", "bound", (lift - F.col("bound")).alias("ci_low"),
        (lift + F.col("bound")).alias("ci_high"),
        F.max(F.coalesce(F.abs(lift) > F.col("bound"), F.lit(False))).over(so_far).alias("crossed"))
