"""Dashboard readouts derived from the summaries and the outcome rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.functions.ratios import percent
from liftlab.functions.times import utc_date
from liftlab.operators.inference import is_control, is_treatment, is_two_arm
from liftlab.sources.schemas import MONEY

# Funnel stages of funnel_summary with their order.
FUNNEL_STAGES = (("sessions", 1), ("product_views", 2), ("carts", 3), ("purchases", 4))

# Step-through rates of funnel_summary: (step name, step number, column).
FUNNEL_STEPS = (("session_to_view", 1, "session_to_view_pct"),
                ("view_to_cart", 2, "view_to_cart_pct"),
                ("cart_to_purchase", 3, "cart_to_purchase_pct"))

# Significance level of the per-segment diagnostics.
SEGMENT_ALPHA = 0.05


def headline_kpis(uf: DataFrame) -> DataFrame:
    """Total users, both conversion rates, relative lift, revenue impact and smaller arm."""
    c, t = is_control(), is_treatment()
    g = uf.groupBy("experiment_id").agg(
        F.count_if(c).alias("nc"), F.count_if(t).alias("nt"),
        F.coalesce(F.sum(F.when(c, F.col("purchased"))), F.lit(0)).alias("xc"),
        F.coalesce(F.sum(F.when(t, F.col("purchased"))), F.lit(0)).alias("xt"),
        F.coalesce(F.sum(F.when(c, F.col("revenue"))), F.lit(0)).alias("rc"),
        F.coalesce(F.sum(F.when(t, F.col("revenue"))), F.lit(0)).alias("rt"))
    pc = F.when(F.col("nc") > 0, F.col("xc") / F.col("nc"))
    pt = F.when(F.col("nt") > 0, F.col("xt") / F.col("nt"))
    rel = F.when(pc == 0, F.lit(0.0)).otherwise((pt - pc) / pc)
    rpu_c = F.when(F.col("nc") > 0, F.col("rc").cast("double") / F.col("nc"))
    rpu_t = F.when(F.col("nt") > 0, F.col("rt").cast("double") / F.col("nt"))
    return g.select(
        "experiment_id", (F.col("nc") + F.col("nt")).alias("total_users"),
        pc.alias("control_rate"), pt.alias("treatment_rate"),
        F.when(pc.isNotNull() & pt.isNotNull(), rel).alias("relative_lift"),
        (F.col("rt") - F.col("rc")).cast(MONEY).alias("revenue_impact"),
        (rpu_t - rpu_c).alias("revenue_per_user_diff"),
        F.least("nc", "nt").alias("smaller_arm"))


def funnel_stage_reach(funnel: DataFrame) -> DataFrame:
    """Per experiment, arm and stage: users reaching it and their share of the arm."""
    stages = F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.lit(no).alias("stage_no"), F.col(name).alias("users"))
        for name, no in FUNNEL_STAGES]))
    df = funnel.select("experiment_id", "variant", "sessions", stages.alias("s"))
    return df.select("experiment_id", "variant", F.col("s.stage").alias("stage"),
                     F.col("s.stage_no").cast("int").alias("stage_no"),
                     F.col("s.users").cast("long").alias("users"),
                     percent("s.users", "sessions").alias("share_pct"))


def _points(a: Column, b: Column) -> Column:
    """a - b for two values rounded to 2 decimals, exact to 2 decimals."""
    return (F.round(a * F.lit(100)) - F.round(b * F.lit(100))) / F.lit(100.0)


def funnel_step_lift(funnel: DataFrame) -> DataFrame:
    """Treatment minus control step-through rate in points, per experiment and step."""
    arms = funnel.where(is_two_arm())
    aggs = []
    for _, no, col in FUNNEL_STEPS:
        aggs += [F.max(F.when(is_control(), F.col(col))).alias(f"c{no}"),
                 F.max(F.when(is_treatment(), F.col(col))).alias(f"t{no}")]
    g = arms.groupBy("experiment_id").agg(*aggs)
    steps = F.explode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.lit(no).alias("step_no"),
                 F.col(f"c{no}").alias("c"), F.col(f"t{no}").alias("t"))
        for name, no, _ in FUNNEL_STEPS]))
    df = g.select("experiment_id", steps.alias("s"))
    return df.select("experiment_id", F.col("s.step").alias("step"),
                     F.col("s.step_no").cast("int").alias("step_no"),
                     F.col("s.c").alias("control_pct"), F.col("s.t").alias("treatment_pct"),
                     _points(F.col("s.t"), F.col("s.c")).alias("lift_points"))


def daily_trend(daily: DataFrame) -> DataFrame:
    """Control and treatment conversion percent side by side per assignment date."""
    g = daily.groupBy("experiment_id", "experiment_date").agg(
        F.max(F.when(is_control(), F.col("conversion_pct"))).alias("control_pct"),
        F.max(F.when(is_treatment(), F.col("conversion_pct"))).alias("treatment_pct"))
    return g.select("experiment_id", "experiment_date", "control_pct", "treatment_pct",
                    _points(F.col("treatment_pct"), F.col("control_pct")).alias("diff_points"))


def arm_label(variant: Column) -> Column:
    """Underscores to spaces and only the first character upper-cased."""
    spaced = F.regexp_replace(variant, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))


def money_text(amount: Column) -> Column:
    """'$' + comma-grouped amount with exactly two decimals."""
    return F.when(amount.isNotNull(), F.concat(F.lit("$"), F.format_number(amount, 2)))


def scorecard(summary: DataFrame) -> DataFrame:
    """experiment_summary with display text for readers."""
    return summary.select(
        "experiment_id", "variant", arm_label(F.col("variant")).alias("arm_label"),
        F.format_number(F.col("users"), 0).alias("users_text"),
        F.when(F.col("users") > 0,
               F.concat(F.format_string("%.2f", percent("purchasers", "users")), F.lit("%")))
        .alias("conversion_text"),
        money_text(F.col("revenue")).alias("revenue_text"),
        money_text(F.col("revenue_per_user")).alias("revenue_per_user_text"),
        money_text(F.col("average_order_value")).alias("average_order_value_text"))


def largest_funnel_drop(funnel: DataFrame) -> DataFrame:
    """The step with the lowest non-null step-through rate (ties to the earlier step)."""
    candidates = [F.when(F.col(col).isNotNull(),
                         F.struct(F.col(col).alias("rate"), F.lit(no).alias("no"), F.lit(name).alias("step")))
                  for name, no, col in FUNNEL_STEPS]
    worst = F.least(*candidates)
    return funnel.select("experiment_id", "variant", worst.alias("w")).select(
        "experiment_id", "variant", F.col("w.step").alias("worst_step"),
        F.col("w.rate").alias("worst_rate_pct"))


def _cut_counts(uf: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """Two-arm counts per experiment, dimension and segment for several cuts at once."""
    cuts = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("segment"))
                               for name, value in dims.items()]))
    rows = uf.where(is_two_arm()).select("experiment_id", "variant", "purchased", cuts.alias("cut"))
    c, t = is_control(), is_treatment()
    return rows.groupBy("experiment_id", F.col("cut.dimension").alias("dimension"),
                        F.col("cut.segment").alias("segment")).agg(
        F.count_if(c).alias("control_users"),
        F.coalesce(F.sum(F.when(c, F.col("purchased"))), F.lit(0)).cast("long").alias("control_conversions"),
        F.count_if(t).alias("treatment_users"),
        F.coalesce(F.sum(F.when(t, F.col("purchased"))), F.lit(0)).cast("long").alias("treatment_conversions"))


def effect_consistency(uf: DataFrame, overall: DataFrame) -> DataFrame:
    """Lift within each device, channel and assignment day, and whether its sign matches overall.

    `overall` is conversion_lift (one row per experiment). Diagnostic only.
    """
    counts = _cut_counts(uf, {
        "device": F.col("device"),
        "acquisition_channel": F.col("acquisition_channel"),
        "experiment_date": F.date_format(utc_date("assigned_at"), "yyyy-MM-dd"),
    })
    s = stats.two_proportion(F.col("control_users"), F.col("control_conversions"),
                             F.col("treatment_users"), F.col("treatment_conversions"))
    cut = counts.select("experiment_id", "dimension", "segment", s["control_rate"].alias("control_rate"),
                        s["treatment_rate"].alias("treatment_rate"), s["absolute_lift"].alias("absolute_lift"))
    ov = overall.select("experiment_id", F.col("absolute_lift").alias("overall_lift"))
    df = cut.join(ov, "experiment_id", "left")
    return df.select("experiment_id", "dimension", "segment", "control_rate", "treatment_rate",
                     "absolute_lift", "overall_lift",
                     (F.signum("absolute_lift") == F.signum("overall_lift")).alias("same_sign"))


def segment_significance(uf: DataFrame) -> DataFrame:
    """Pooled z-test and Wald interval of the lift per device and channel segment."""
    counts = _cut_counts(uf, {"device": F.col("device"),
                              "acquisition_channel": F.col("acquisition_channel")})
    s = stats.two_proportion(F.col("control_users"), F.col("control_conversions"),
                             F.col("treatment_users"), F.col("treatment_conversions"))
    return counts.select(
        "experiment_id", "dimension", "segment", "control_users", "control_conversions",
        "treatment_users", "treatment_conversions", s["z_score"].alias("z_score"),
        s["p_value"].alias("p_value"), s["ci_low"].alias("ci_low"), s["ci_high"].alias("ci_high"),
        F.coalesce(s["p_value"] < F.lit(SEGMENT_ALPHA), F.lit(False)).alias("significant"))

