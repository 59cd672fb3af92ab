"""Per-experiment statistics as distributed aggregations plus column math.

Each operator first reduces user_funnel rows to a handful of counts per
experiment (and per segment or day where asked), then evaluates the formulas
of liftlab.functions.stats on those few rows. Any number of experiments runs
in one job, and an experiment with an empty arm yields nulls instead of
failing the others.

Only variants exactly 'control' and 'treatment' enter the two-arm statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlab.functions import stats
from liftlab.functions.times import utc_date, week_monday

CONTROL = "control"
TREATMENT = "treatment"

# Plan values used when an experiment is missing from the catalog.
DEFAULT_ALPHA = 0.05
DEFAULT_POWER = 0.80
DEFAULT_MDE = 0.025
DEFAULT_CONTROL_SHARE = 0.5

# Significance level of the sample-ratio test.
SRM_THRESHOLD = 0.01

# Recommendation texts of the decision record.
SHIP = "Ship treatment"
HOLD = "Do not ship; collect more evidence"

# Minimum detectable effects of the power curve: 0.005, 0.010, ..., 0.050.
POWER_CURVE_MDES = tuple(round(0.005 * k, 3) for k in range(1, 11))

# Resolution of the detectable-effect search grid.
DETECTABLE_MDE_STEP = 0.0001


def is_control() -> Column:
    return F.col("variant") == F.lit(CONTROL)


def is_treatment() -> Column:
    return F.col("variant") == F.lit(TREATMENT)


def is_two_arm() -> Column:
    return F.col("variant").isin(CONTROL, TREATMENT)


def _arm_aggs(keep: Column | None = None) -> list[Column]:
    c, t = is_control(), is_treatment()
    if keep is not None:
        c, t = c & keep, t & keep
    return [
        F.count_if(c).alias("control_users"),
        F.coalesce(F.sum(F.when(c, F.col("purchased"))), F.lit(0)).cast("long").alias("control_conversions"),
        F.count_if(t).alias("treatment_users"),
        F.coalesce(F.sum(F.when(t, F.col("purchased"))), F.lit(0)).cast("long").alias("treatment_conversions"),
    ]


def arm_counts(uf: DataFrame, by: Sequence[str] = (), keep: Column | None = None,
               extra: Sequence[Column] = ()) -> DataFrame:
    """Per experiment (and `by`), users and purchasers of control and treatment.

    `keep` optionally restricts which rows are counted while every group of
    the input still gets its row; `extra` aggregates ride along in the same pass.
    """
    g = uf.groupBy("experiment_id", *by).agg(*_arm_aggs(keep), *extra)
    return g.select("experiment_id", *by, "control_users", "control_conversions",
                    "treatment_users", "treatment_conversions",
                    *[c for c in g.columns if c not in (
                        "experiment_id", *by, "control_users", "control_conversions",
                        "treatment_users", "treatment_conversions")])


def plan_parameters(catalog: DataFrame) -> DataFrame:
    """Per catalog experiment: alpha, power, planned_mde and the planned control share.

    The control share is control / (control + treatment) of arm_shares, taken
    in the order of arms.
    """
    def share(arm: str) -> Column:
        pos = F.array_position("arms", arm).cast("int")
        return F.when(pos > 0, F.try_element_at("arm_shares", pos))
    sc, st = share(CONTROL), share(TREATMENT)
    return catalog.select(
        "experiment_id", "alpha", "power", "planned_mde",
        F.when((sc + st) > 0, sc / (sc + st)).alias("control_share"),
    )


def _with_plan(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    p = plan_parameters(catalog)
    return counts.join(p, "experiment_id", "left").select(
        counts["*"],
        F.coalesce(F.col("alpha"), F.lit(DEFAULT_ALPHA)).alias("alpha"),
        F.coalesce(F.col("power"), F.lit(DEFAULT_POWER)).alias("power"),
        F.coalesce(F.col("planned_mde"), F.lit(DEFAULT_MDE)).alias("planned_mde"),
        F.coalesce(F.col("control_share"), F.lit(DEFAULT_CONTROL_SHARE)).alias("control_share"),
    )


def _arm_stats() -> dict[str, Column]:
    """Two-arm statistics over the count columns of arm_counts."""
    return stats.two_proportion(F.col("control_users"), F.col("control_conversions"),
                                F.col("treatment_users"), F.col("treatment_conversions"))


def conversion_lift(counts: DataFrame) -> DataFrame:
    """Control and treatment conversion rates with absolute and relative lift."""
    s = _arm_stats()
    return counts.select("experiment_id", *[s[k].alias(k) for k in
                         ("control_rate", "treatment_rate", "absolute_lift", "relative_lift")])


def two_proportion_test(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pooled two-sided z-test; significant when p < the experiment's alpha."""
    df = _with_plan(counts, catalog)
    s = _arm_stats()
    return df.select("experiment_id", s["z_score"].alias("z_score"), s["p_value"].alias("p_value"),
                     F.coalesce(s["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"))


def lift_confidence_interval(counts: DataFrame) -> DataFrame:
    """Unpooled Wald interval of the absolute lift with multiplier 1.96."""
    s = _arm_stats()
    return counts.select("experiment_id", s["absolute_lift"].alias("absolute_lift"),
                         s["ci_low"].alias("ci_low"), s["ci_high"].alias("ci_high"))


def _srm_columns(nc: Column, nt: Column, share: Column) -> dict[str, Column]:
    chi = stats.srm_chi_square(nc, nt, share)
    p = stats.srm_p_value(chi)
    return {"chi_square": chi, "p_value": p,
            "passed": F.coalesce(p >= F.lit(SRM_THRESHOLD), F.lit(False))}


def sample_ratio_mismatch(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Chi-square test of control and treatment counts against the planned split."""
    df = _with_plan(counts, catalog)
    s = _srm_columns(F.col("control_users"), F.col("treatment_users"), F.col("control_share"))
    return df.select("experiment_id", "control_users", "treatment_users",
                     F.col("control_share").alias("expected_control_share"),
                     *[s[k].alias(k) for k in ("chi_square", "p_value", "passed")])


def _required(alpha: Column, power: Column, baseline: Column, mde: Column) -> Column:
    return stats.required_sample_size(baseline, mde, alpha, power)


def required_sample_size(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Users per arm to detect the planned MDE from the observed control rate."""
    df = _with_plan(counts, catalog)
    b = _arm_stats()["control_rate"]
    return df.select("experiment_id", b.alias("baseline_rate"), "planned_mde",
                     _required(F.col("alpha"), F.col("power"), b, F.col("planned_mde"))
                     .alias("required_users_per_variant"))


def power_check(counts: DataFrame, catalog: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Whether the smaller arm has reached the required sample size; columns named in `carry` are kept at the end."""
    df = _with_plan(counts, catalog)
    required = _required(F.col("alpha"), F.col("power"), _arm_stats()["control_rate"], F.col("planned_mde"))
    df = df.select("experiment_id", F.least("control_users", "treatment_users").alias("smaller_arm"),
                   required.alias("required_users_per_variant"), *carry)
    smaller, req = F.col("smaller_arm"), F.col("required_users_per_variant")
    return df.select("experiment_id", smaller, req,
                     F.coalesce(req.isNotNull() & (smaller >= req), F.lit(False))
                     .alias("adequately_powered"), *carry)


DECISION_COLUMNS = (
    "experiment_id", "control_users", "treatment_users", "control_conversions",
    "treatment_conversions", "control_rate", "treatment_rate", "absolute_lift", "relative_lift",
    "z_score", "p_value", "ci_low", "ci_high", "significant", "srm_chi_square", "srm_p_value",
    "srm_passed", "planned_mde", "required_users_per_variant", "adequately_powered",
    "recommendation", "status",
)


def decision(counts: DataFrame, catalog: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The full decision record per row of arm counts, with the plan of its experiment in the catalog.

    status is 'missing_arm' when an arm has no users: then every statistic is
    null and every gate false. Otherwise 'ok'. Columns of `counts` named in
    `carry` are kept at the end.
    """
    df = _with_plan(counts, catalog)
    ok = (F.col("control_users") > 0) & (F.col("treatment_users") > 0)
    s = _arm_stats()
    srm = _srm_columns(F.col("control_users"), F.col("treatment_users"), F.col("control_share"))
    required = _required(F.col("alpha"), F.col("power"), s["control_rate"], F.col("planned_mde"))
    stat = {
        "control_rate": s["control_rate"], "treatment_rate": s["treatment_rate"],
        "absolute_lift": s["absolute_lift"], "relative_lift": s["relative_lift"],
        "z_score": s["z_score"], "p_value": s["p_value"],
        "ci_low": s["ci_low"], "ci_high": s["ci_high"],
        "srm_chi_square": srm["chi_square"], "srm_p_value": srm["p_value"],
        "required_users_per_variant": required,
    }
    cols = {k: F.when(ok, v) for k, v in stat.items()}
    gates = df.select(
        "experiment_id", "control_users", "treatment_users", "control_conversions",
        "treatment_conversions", "planned_mde", ok.alias("_ok"), *carry,
        *[v.alias(k) for k, v in cols.items()],
        F.coalesce(ok & (s["p_value"] < F.col("alpha")), F.lit(False)).alias("significant"),
        F.coalesce(ok & srm["passed"], F.lit(False)).alias("srm_passed"),
    ).withColumn(
        "adequately_powered",
        F.coalesce(F.col("_ok") & F.col("required_users_per_variant").isNotNull()
                   & (F.least("control_users", "treatment_users") >= F.col("required_users_per_variant")),
                   F.lit(False)))
    ship = (F.col("significant") & (F.coalesce(F.col("absolute_lift"), F.lit(0.0)) > 0)
            & F.col("srm_passed") & F.col("adequately_powered"))
    return gates.select(
        *[c for c in DECISION_COLUMNS if c not in ("recommendation", "status")],
        F.when(ship, F.lit(SHIP)).otherwise(F.lit(HOLD)).alias("recommendation"),
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("missing_arm")).alias("status"), *carry,
    )


def multi_arm_comparisons(uf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every non-null, non-control arm of each experiment compared with its control."""
    per_arm = uf.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("users"), F.sum("purchased").cast("long").alias("conversions"))
    control = per_arm.where(is_control()).select(
        "experiment_id", F.col("users").alias("control_users"),
        F.col("conversions").alias("control_conversions"))
    arms = per_arm.where(F.col("variant").isNotNull() & ~is_control())
    df = arms.join(control, "experiment_id", "left").select(
        "experiment_id", "variant",
        F.coalesce("control_users", F.lit(0)).alias("control_users"),
        F.coalesce("control_conversions", F.lit(0)).alias("control_conversions"),
        F.col("users").alias("treatment_users"), F.col("conversions").alias("treatment_conversions"))
    df = _with_plan(df, catalog)
    s = _arm_stats()
    return df.select(
        "experiment_id", "variant", "control_users", F.col("treatment_users").alias("arm_users"),
        s["control_rate"].alias("control_rate"), s["treatment_rate"].alias("arm_rate"),
        s["absolute_lift"].alias("absolute_lift"), s["relative_lift"].alias("relative_lift"),
        s["z_score"].alias("z_score"), s["p_value"].alias("p_value"),
        s["ci_low"].alias("ci_low"), s["ci_high"].alias("ci_high"),
        F.coalesce(s["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"),
    )


def _dated_arm_rows(uf: DataFrame) -> DataFrame:
    return (uf.where(is_two_arm() & F.col("assigned_at").isNotNull())
            .withColumn("experiment_date", utc_date("assigned_at")))


def srm_by_day(uf: DataFrame, catalog: DataFrame) -> DataFrame:
    """The sample-ratio test on each assignment day's control and treatment counts."""
    counts = arm_counts(_dated_arm_rows(uf), by=["experiment_date"])
    df = _with_plan(counts, catalog)
    s = _srm_columns(F.col("control_users"), F.col("treatment_users"), F.col("control_share"))
    return df.select("experiment_id", "experiment_date", "control_users", "treatment_users",
                     *[s[k].alias(k) for k in ("chi_square", "p_value", "passed")])


# Shopper attributes whose mix is compared between arms.
BALANCE_COVARIATES = ("device", "acquisition_channel", "country")


def covariate_balance(uf: DataFrame, covariates: Sequence[str] = BALANCE_COVARIATES) -> DataFrame:
    """Pearson chi-square of the arm-by-level table of each shopper attribute."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).alias("level")) for c in covariates]))
    levels = (uf.where(is_two_arm())
              .select("experiment_id", "variant", pairs.alias("p"))
              .groupBy("experiment_id", F.col("p.covariate").alias("covariate"),
                       F.col("p.level").alias("level"))
              .agg(F.count_if(is_control()).alias("oc"), F.count_if(is_treatment()).alias("ot")))
    w = Window.partitionBy("experiment_id", "covariate")
    nc, nt = F.sum("oc").over(w), F.sum("ot").over(w)
    cells = levels.select("experiment_id", "covariate", "oc", "ot",
                          nc.alias("nc"), nt.alias("nt"), (F.col("oc") + F.col("ot")).alias("r"))
    n = F.col("nc") + F.col("nt")
    ec = F.col("r") * F.col("nc") / n
    et = F.col("r") * F.col("nt") / n
    cell_chi = (F.col("oc") - ec) * (F.col("oc") - ec) / ec + (F.col("ot") - et) * (F.col("ot") - et) / et
    g = cells.groupBy("experiment_id", "covariate").agg(
        F.count(F.lit(1)).alias("levels"), F.first("nc").alias("nc"), F.first("nt").alias("nt"),
        F.sum(F.when((F.col("nc") > 0) & (F.col("nt") > 0), cell_chi)).alias("chi"))
    valid = (F.col("nc") > 0) & (F.col("nt") > 0) & (F.col("levels") > 1)
    df = F.col("levels") - F.lit(1)
    return g.select(
        "experiment_id", "covariate", "levels",
        F.when(valid, F.col("chi")).alias("chi_square"),
        F.when(valid, df).cast("long").alias("df"),
        F.when(valid, stats.chi_square_sf(F.col("chi"), df)).alias("p_value"),
    )


def cumulative_daily_lift(uf: DataFrame) -> DataFrame:
    """Lift and z-test on everyone assigned up to and including each assignment day."""
    daily = arm_counts(_dated_arm_rows(uf), by=["experiment_date"])
    w = (Window.partitionBy("experiment_id").orderBy("experiment_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = daily.select("experiment_id", "experiment_date", *[
        F.sum(c).over(w).cast("long").alias(c) for c in
        ("control_users", "control_conversions", "treatment_users", "treatment_conversions")])
    s = _arm_stats()
    return cum.select("experiment_id", "experiment_date", "control_users", "control_conversions",
                      "treatment_users", "treatment_conversions",
                      s["absolute_lift"].alias("absolute_lift"), s["z_score"].alias("z_score"),
                      s["p_value"].alias("p_value"))


def experiment_runtime_estimate(uf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Days the smaller arm still needs, at its observed daily pace, to reach the required size."""
    days = F.countDistinct(F.when(is_two_arm(), utc_date("assigned_at"))).alias("days_observed")
    df = power_check(arm_counts(uf, extra=[days]), catalog, carry=["days_observed"])
    pace_ok = (F.col("days_observed") > 0) & (F.col("smaller_arm") > 0)
    pace = F.when(pace_ok, F.col("smaller_arm") / F.col("days_observed"))
    # greatest() skips nulls, so an unknown requirement is kept null explicitly.
    remaining = F.when(F.col("required_users_per_variant").isNotNull(),
                       F.greatest(F.lit(0), F.col("required_users_per_variant") - F.col("smaller_arm")))
    days_needed = F.when(remaining == 0, F.lit(0)).otherwise(F.ceil(remaining / pace))
    return df.select(
        "experiment_id", "days_observed", "smaller_arm", pace.alias("daily_pace"),
        remaining.cast("long").alias("remaining_users"),
        F.when(pace_ok & F.col("required_users_per_variant").isNotNull(), days_needed)
        .cast("long").alias("days_needed"),
    )


def power_curve(counts: DataFrame, catalog: DataFrame, mdes: Sequence[float] = POWER_CURVE_MDES) -> DataFrame:
    """Required users per arm over a grid of minimum detectable effects."""
    df = _with_plan(counts, catalog)
    b = _arm_stats()["control_rate"]
    base = df.select("experiment_id", "alpha", "power", "control_users", "treatment_users",
                     b.alias("baseline_rate"),
                     F.explode(F.array(*[F.lit(float(m)) for m in mdes])).alias("mde"))
    req = _required(F.col("alpha"), F.col("power"), F.col("baseline_rate"), F.col("mde"))
    return base.select(
        "experiment_id", "mde", "baseline_rate", req.alias("required_users_per_variant"),
        F.coalesce(req.isNotNull() & (F.least("control_users", "treatment_users") >= req),
                   F.lit(False)).alias("powered"))


def detectable_effect(counts: DataFrame, catalog: DataFrame, step: float = DETECTABLE_MDE_STEP) -> DataFrame:
    """Smallest MDE on a fine grid whose required sample fits in the smaller arm.

    The grid is evaluated per experiment (at most 1/step rows each), with the
    normal quantiles computed once per experiment before the grid is expanded.
    """
    df = _with_plan(counts, catalog)
    b = _arm_stats()["control_rate"]
    n_steps = int(round(1.0 / step))
    base = df.select(
        "experiment_id", b.alias("baseline_rate"),
        F.least("control_users", "treatment_users").alias("smaller_arm"),
        stats.normal_quantile(F.lit(1.0) - F.col("alpha") / F.lit(2.0)).alias("za"),
        stats.normal_quantile(F.col("power")).alias("zb"))
    valid = (F.col("baseline_rate") > 0) & (F.col("baseline_rate") < 1) & (F.col("smaller_arm") > 0)
    grid = (base.where(valid)
            .select("experiment_id", "baseline_rate", "smaller_arm", "za", "zb",
                    F.explode(F.sequence(F.lit(1), F.lit(n_steps - 1))).alias("k"))
            .withColumn("mde", F.col("k") / F.lit(float(n_steps))))
    bb, mde = F.col("baseline_rate"), F.col("mde")
    req = stats.required_formula(bb, mde, F.col("za"), F.col("zb"))
    best = (grid.where((mde < F.lit(1.0) - bb) & req.isNotNull() & (req <= F.col("smaller_arm")))
            .groupBy("experiment_id").agg(F.min("mde").alias("detectable_mde")))
    return base.join(best, "experiment_id", "left").select(
        "experiment_id", "baseline_rate", "smaller_arm", "detectable_mde")


def revenue_welch_test(uf: DataFrame) -> DataFrame:
    """Large-sample (Welch) test of the revenue-per-user difference, treatment minus control."""
    rev = F.col("revenue").cast("double")
    aggs = []
    for arm, cond in (("c", is_control()), ("t", is_treatment())):
        v = F.when(cond, rev)
        aggs += [F.count(v).alias(f"n{arm}"), F.avg(v).alias(f"mean_{arm}"),
                 F.var_samp(v).alias(f"s2{arm}")]
    g = uf.groupBy("experiment_id").agg(*aggs)
    ok = (F.col("nc") > 0) & (F.col("nt") > 0)
    two = (F.col("nc") >= 2) & (F.col("nt") >= 2)
    diff = F.when(ok, F.col("mean_t") - F.col("mean_c"))
    se = F.when(two, F.sqrt(F.col("s2c") / F.col("nc") + F.col("s2t") / F.col("nt")))
    t = F.when(se > 0, diff / se)
    return g.select(
        "experiment_id", F.when(F.col("nc") > 0, F.col("mean_c")).alias("control_mean"),
        F.when(F.col("nt") > 0, F.col("mean_t")).alias("treatment_mean"),
        diff.alias("diff"), se.alias("se"), t.alias("t_stat"),
        stats.normal_two_sided_p(t).alias("p_value"),
        (diff - F.lit(stats.WALD_MULTIPLIER) * se).alias("ci_low"),
        (diff + F.lit(stats.WALD_MULTIPLIER) * se).alias("ci_high"),
    )


def guardrail_refund_rate(uf: DataFrame, orders_per_user: DataFrame) -> DataFrame:
    """Share of orders refunded per arm and a pooled two-proportion test of the difference.

    orders_per_user has user_id, orders and refunds (one row per buyer), so
    orders are reduced per buyer before they meet the outcome rows.
    """
    df = uf.select("experiment_id", "user_id", "variant").join(orders_per_user, "user_id", "left")
    c, t = is_control(), is_treatment()
    g = df.groupBy("experiment_id").agg(
        F.coalesce(F.sum(F.when(c, F.col("orders"))), F.lit(0)).cast("long").alias("control_orders"),
        F.coalesce(F.sum(F.when(c, F.col("refunds"))), F.lit(0)).cast("long").alias("control_refunds"),
        F.coalesce(F.sum(F.when(t, F.col("orders"))), F.lit(0)).cast("long").alias("treatment_orders"),
        F.coalesce(F.sum(F.when(t, F.col("refunds"))), F.lit(0)).cast("long").alias("treatment_refunds"),
    )
    s = stats.two_proportion(F.col("control_orders"), F.col("control_refunds"),
                             F.col("treatment_orders"), F.col("treatment_refunds"))
    rc = F.when(F.col("control_orders") > 0, F.col("control_refunds") / F.col("control_orders"))
    rt = F.when(F.col("treatment_orders") > 0, F.col("treatment_refunds") / F.col("treatment_orders"))
    return g.select("experiment_id", "control_orders", "control_refunds", "treatment_orders",
                    "treatment_refunds", rc.alias("control_refund_rate"), rt.alias("treatment_refund_rate"),
                    (rt - rc).alias("rate_diff"), s["z_score"].alias("z_score"), s["p_value"].alias("p_value"))


def weekly_cohort_lift(uf: DataFrame) -> DataFrame:
    """Conversion lift per weekly assignment cohort (weeks start on Monday, UTC)."""
    rows = (uf.where(is_two_arm() & F.col("assigned_at").isNotNull())
            .withColumn("cohort_week", week_monday(utc_date("assigned_at"))))
    counts = arm_counts(rows, by=["cohort_week"])
    rc = F.when(F.col("control_users") > 0, F.col("control_conversions") / F.col("control_users"))
    rt = F.when(F.col("treatment_users") > 0, F.col("treatment_conversions") / F.col("treatment_users"))
    return counts.select("experiment_id", "cohort_week", "control_users", "treatment_users",
                         rc.alias("control_rate"), rt.alias("treatment_rate"),
                         (rt - rc).alias("absolute_lift"))


def novelty_decay_test(uf: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Whether the weekly cohort lift trends down: weighted least-squares slope of lift over cohort week.

    x is the number of weeks since the experiment's first cohort, y the
    cohort's absolute lift. A cohort weighs as much as its lift is certain (the
    inverse of the lift's variance), so the slope's standard error follows from
    the weights and a normal p-value fits. Cohorts with an empty arm, or where
    no arm's outcomes vary, have no weight and are left out. fading is true
    when the slope is negative and p < alpha.
    """
    rc, rt = F.col("control_rate"), F.col("treatment_rate")
    variance = rc * (1 - rc) / F.col("control_users") + rt * (1 - rt) / F.col("treatment_users")
    cohorts = weekly_cohort_lift(uf).where(F.col("absolute_lift").isNotNull()).withColumn("_var", variance)
    # Weeks since a fixed Monday; the slope does not depend on the origin.
    x = F.datediff("cohort_week", F.lit("2024-01-01").cast("date")) / F.lit(7.0)
    pts = cohorts.where(F.col("_var") > 0).select(
        "experiment_id", x.alias("x"), F.col("absolute_lift").alias("y"), (1 / F.col("_var")).alias("w"))
    mean = pts.groupBy("experiment_id").agg((F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("_mx"))
    d = F.col("x") - F.col("_mx")
    g = pts.join(mean, "experiment_id").groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum(F.col("w") * d * d).alias("sxx"),
        F.sum(F.col("w") * d * F.col("y")).alias("sxy"))
    several = (F.col("cohorts") >= 2) & (F.col("sxx") > 0)
    slope = F.when(several, F.col("sxy") / F.col("sxx"))
    se = F.when(several, 1 / F.sqrt("sxx"))
    p = stats.normal_two_sided_p(slope / se)
    return g.select(
        "experiment_id", "cohorts", slope.alias("slope_per_week"), se.alias("slope_se"),
        p.alias("p_value"), F.coalesce((slope < 0) & (p < F.lit(alpha)), F.lit(False)).alias("fading"))
