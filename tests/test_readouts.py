"""Dashboard readouts: formatting, totals and step selection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from liftlab.operators import metrics, readouts
from liftlab.plans import jobs


def test_scorecard_text(spark):
    summary = spark.createDataFrame(
        [("e", "treatment_b", 5989, 1069, Decimal("54307.40"), 9.07, 50.8),
         ("e", None, 3, 0, Decimal("0.00"), 0.0, None)],
        "experiment_id string, variant string, users long, purchasers long, revenue decimal(18,2), "
        "revenue_per_user double, average_order_value double")
    rows = {r.variant: r for r in readouts.scorecard(summary).collect()}
    r = rows["treatment_b"]
    assert (r.arm_label, r.users_text, r.conversion_text) == ("Treatment b", "5,989", "17.85%")
    assert (r.revenue_text, r.revenue_per_user_text, r.average_order_value_text) == ("$54,307.40", "$9.07", "$50.80")
    n = rows[None]
    assert n.arm_label is None and n.conversion_text == "0.00%" and n.average_order_value_text is None


def test_explorer_and_cube_totals(spark, data_root):
    uf = jobs.user_funnel(spark, f"{data_root}/odd")
    ex = metrics.segment_explorer(uf).collect()
    totals = {(r.experiment_id, r.variant): r.users for r in ex if r.dimension == "all"}
    for dim in ("device", "acquisition_channel"):
        sums: dict = {}
        for r in ex:
            if r.dimension == dim:
                sums[(r.experiment_id, r.variant)] = sums.get((r.experiment_id, r.variant), 0) + r.users
        assert sums == totals
    assert all(r.segment == "All users" for r in ex if r.dimension == "all")
    cube = metrics.segment_cube(uf)
    top = {(r.experiment_id, r.variant): r.users for r in
           cube.where(~F.col("by_device") & ~F.col("by_channel") & ~F.col("by_country")).collect()}
    assert top == totals
    assert cube.select("by_device", "by_channel", "by_country").distinct().count() == 8


def test_largest_drop_ties_and_nulls(spark):
    fs = spark.createDataFrame(
        [("e", "a", 50.0, 40.0, 40.0), ("e", "b", None, None, None), ("e", "c", None, 70.0, 20.0)],
        "experiment_id string, variant string, session_to_view_pct double, view_to_cart_pct double, "
        "cart_to_purchase_pct double")
    got = {r.variant: (r.worst_step, r.worst_rate_pct) for r in readouts.largest_funnel_drop(fs).collect()}
    assert got == {"a": ("view_to_cart", 40.0), "b": (None, None), "c": ("cart_to_purchase", 20.0)}


def test_step_lift_is_exact_in_points(spark):
    fs = spark.createDataFrame(
        [("e", "control", 81.73, 38.71, 56.41), ("e", "treatment", 82.76, 41.71, 63.66)],
        "experiment_id string, variant string, session_to_view_pct double, view_to_cart_pct double, "
        "cart_to_purchase_pct double")
    got = {r.step: r.lift_points for r in readouts.funnel_step_lift(fs).collect()}
    assert got == {"session_to_view": 1.03, "view_to_cart": 3.0, "cart_to_purchase": 7.25}


def test_headline_revenue_impact(spark):
    uf = spark.createDataFrame(
        [("e", "u1", "control", 1, Decimal("10.00")), ("e", "u2", "treatment", 1, Decimal("25.50")),
         ("e", "u3", "treatment", 0, Decimal("0.00")), ("e", "u4", "holdout", 1, Decimal("99.00"))],
        "experiment_id string, user_id string, variant string, purchased int, revenue decimal(18,2)")
    r = readouts.headline_kpis(uf).collect()[0]
    assert r.total_users == 3 and r.smaller_arm == 1
    assert r.revenue_impact == Decimal("15.50")
    assert r.relative_lift == -0.5 and r.revenue_per_user_diff == 25.5 / 2 - 10.0


def _null_first_key(row, n):
    return tuple((v is not None, v) for v in row[:n])


def test_segment_outputs_are_ordered_nulls_first(spark, data_root):
    uf = jobs.user_funnel(spark, f"{data_root}/odd")
    for df in (metrics.segment_results(uf), metrics.acquisition_results(uf), metrics.country_results(uf),
               metrics.daily_experiment_results(uf)):
        rows = [tuple(r) for r in df.collect()]
        assert rows == sorted(rows, key=lambda r: _null_first_key(r, 3))
        assert any(r[1] is None for r in rows) or any(r[2] is None for r in rows)


def test_device_cuts_flag_only_tablet(spark):
    """A worked example of purchasers/users by device: tablet alone has a negative lift."""
    from liftlab.operators import inference
    cuts = {"desktop": ((378, 1948), (429, 1942)), "mobile": ((611, 3666), (818, 3707)),
            "tablet": ((80, 375), (74, 362))}
    spec = [(dev, arm, x, n) for dev, arms in cuts.items() for arm, (x, n) in zip(("control", "treatment"), arms)]
    base = spark.createDataFrame(spec, "device string, variant string, x long, n long")
    uf = (base.select("device", "variant", "x", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
          .select(F.lit("e").alias("experiment_id"), F.concat_ws("-", "device", "variant", F.col("i").cast("string"))
                  .alias("user_id"), "device", F.lit("organic").alias("acquisition_channel"), "variant",
                  (F.col("i") <= F.col("x")).cast("int").alias("purchased"),
                  F.lit(None).cast("timestamp").alias("assigned_at")))
    overall = inference.conversion_lift(inference.arm_counts(uf))
    rows = {r.segment: r for r in readouts.effect_consistency(uf, overall).where("dimension = 'device'").collect()}
    assert {k for k, r in rows.items() if r.absolute_lift < 0} == {"tablet"}
    assert [k for k, r in rows.items() if not r.same_sign] == ["tablet"]
    assert rows["mobile"].control_rate == 611 / 3666


def test_worked_funnel_largest_drop(spark):
    """Worked step rates: the largest drop is view to cart in both arms."""
    fs = spark.createDataFrame(
        [("e", "control", 81.73, 38.71, 56.41), ("e", "treatment", 82.76, 41.71, 63.66)],
        "experiment_id string, variant string, session_to_view_pct double, view_to_cart_pct double, "
        "cart_to_purchase_pct double")
    assert {r.worst_step for r in readouts.largest_funnel_drop(fs).collect()} == {"view_to_cart"}
