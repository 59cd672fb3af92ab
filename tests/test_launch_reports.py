"""Reports made before a launch, on made-up rows with results worked out by hand, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlab.operators import after_assignment, inference, model, readouts, replay, safeguards
from liftlab.plans import jobs, launch_sql, review
from liftlab.sources.schemas import RAW_SCHEMAS
from liftlab.sources.tables import load_raw_tables
from tests.builders import catalog, frame
from tests.compare import assert_same_rows, duckdb_rows, rows_of

ARMS = ["control", "treatment"]


def text(day: int, hour: int = 0, minute: int = 0) -> str:
    return f"2026-03-{day:02}T{hour:02}:{minute:02}:00Z"


def arrival(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def assigned(spark, rows: list[tuple]):
    """Known assigned shoppers: (experiment, shopper, arm, time text)."""
    shoppers = frame(spark, "shoppers", [(u, None, None, None, None, arrival(1)) for u in {r[1] for r in rows}])
    return model.assigned_profiles(frame(spark, "arm_assignments", [(u, e, v, at) for e, u, v, at in rows]), shoppers)


def events(spark, rows: list[tuple]):
    """Events (shopper, name, time text) that arrive at once."""
    return frame(spark, "funnel_events", [
        (i, u, f"s-{u}", name, at, dt.datetime.fromisoformat(at) if at else arrival(1), None)
        for i, (u, name, at) in enumerate(rows)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(launch_sql.LAUNCH_SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    columns, expected = duckdb_rows(launch_sql.LAUNCH_SQL[name], data_dir, list(RAW_SCHEMAS))
    assert df.columns == columns
    assert_same_rows(rows_of(df), expected, name)


def test_curve_counts_each_shopper_for_the_days_observed(spark):
    shoppers = assigned(spark, [("e", "a", "control", text(1)), ("e", "b", "control", text(1)),
                                ("e", "late", "control", text(2, 12)), ("e", "quick", "treatment", text(1, 12))])
    log = events(spark, [("a", "purchase", text(2, 6)), ("b", "search", text(4, 13)), ("late", "search", text(3)),
                         # Before and after the assignment on the same date: only the latter counts, on day 0.
                         ("quick", "purchase", text(1, 11)), ("quick", "purchase", text(1, 13)), ("quick", "purchase", text(3))])
    got = {(r.variant, r.day): (r.at_risk, r.buyers, r.converted_share)
           for r in after_assignment.conversion_curve(shoppers, log.unionAll(log)).collect()}
    # Observation ends on 4 March at 13:00: three whole days for a and b, two for the late shopper.
    assert got == {("control", 0): (3, 0, 0.0), ("control", 1): (3, 1, pytest.approx(1 / 3)),
                   ("control", 2): (1, 0, pytest.approx(1 / 3)), ("treatment", 0): (1, 1, 1.0)}


def test_retention_lets_shoppers_return(spark):
    shoppers = assigned(spark, [("e", "a", "control", text(1, 12)), ("e", "b", "control", text(9))])
    log = events(spark, [("a", "search", text(1, 11)), ("a", "search", text(8, 11)), ("a", "search", text(16)),
                         ("b", "search", text(9, 1)), ("b", "search", text(22, 13))])
    got = {r.week: (r.observed, r.active, r.active_share) for r in after_assignment.weekly_retention(shoppers, log).collect()}
    assert got == {0: (2, 2, 1.0), 1: (1, 0, 0.0), 2: (1, 1, 1.0)}


def test_exposure_starts_after_assignment(spark):
    rows = [("e", f"c{i}", "control", text(2)) for i in range(4)] + [("e", f"t{i}", "treatment", text(2)) for i in range(4)]
    log = [(u, "search", text(1)) for _, u, _, _ in rows]
    # One control buys before its cart, one treatment after it; a third reached the cart only before the assignment.
    log += [("c0", "add_to_cart", text(3)), ("c0", "purchase", text(2, 1)), ("t0", "add_to_cart", text(3)),
            ("t0", "purchase", text(3)), ("t1", "add_to_cart", text(1)), ("t1", "purchase", text(4))]
    got = {r.stage: r for r in after_assignment.exposed_lift(assigned(spark, rows), events(spark, log)).collect()}
    assert set(got) == set(after_assignment.EXPOSURE_STAGES)
    cart = got["add_to_cart"]
    assert (cart.control_exposed, cart.control_conversions, cart.treatment_exposed, cart.treatment_conversions) == (1, 0, 1, 1)
    assert cart.absolute_lift == 1.0 and cart.reach_p_value == pytest.approx(1.0)
    assert got["product_view"].p_value is None and got["product_view"].control_exposed == 0


def test_adjusted_lift_equals_regression_residuals(spark):
    rng = np.random.default_rng(1)
    x = rng.poisson(3, 400)
    treated = rng.random(400) < 0.5
    y = (rng.random(400) < 0.1 + 0.1 * np.minimum(x, 7) + 0.05 * treated).astype(int)
    uf = spark.createDataFrame([("e", str(i), ARMS[int(t)], int(b)) for i, (t, b) in enumerate(zip(treated, y))]
                               + [("alone", "0", "control", 1)], "experiment_id string, user_id string, variant string, purchased int")
    earlier = spark.createDataFrame([("e", str(i), int(n)) for i, n in enumerate(x) if n], "experiment_id string, user_id string, earlier_events long")
    got = {r.experiment_id: r for r in after_assignment.activity_adjusted_lift(uf, earlier).collect()}
    def cov(a, b, own):
        return np.mean((a[own] - a[own].mean()) * (b[own] - b[own].mean())) / own.sum()
    theta = sum(cov(x, y, own) for own in (treated, ~treated)) / sum(cov(x, x, own) for own in (treated, ~treated))
    r = y - theta * x
    assert got["e"].theta == pytest.approx(theta)
    assert got["e"].adjusted_lift == pytest.approx(r[treated].mean() - r[~treated].mean())
    assert got["e"].standard_error == pytest.approx(math.sqrt(cov(r, r, treated) + cov(r, r, ~treated)))
    plain = inference.lift_confidence_interval(inference.arm_counts(uf)).where("experiment_id = 'e'").first()
    assert got["e"].ci_high - got["e"].ci_low < plain.ci_high - plain.ci_low
    assert got["alone"].adjusted_lift is None and got["alone"].theta is None


def test_replayed_decision_equals_the_decision_on_what_was_known(spark, data_root):
    t = load_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    got = {r.experiment_id: r for r in replay.fixed_horizon_decision(
        replay.known_outcomes(t.arm_assignments, t.shoppers, t.funnel_events), t.experiment_catalog).collect()}
    plans = [r for r in t.experiment_catalog.collect() if r.ends_at]
    assert set(got) == {p.experiment_id for p in plans}
    for plan in plans:
        end = F.lit(plan.ends_at)
        known = model.user_funnel(
            t.arm_assignments.where(F.col("assigned_at").try_cast("timestamp") <= end), t.shoppers.where(F.col("updated_at") <= end),
            t.funnel_events.where(F.col("received_at") <= end), t.checkout_orders.where(F.col("updated_at") <= end))
        want = inference.decision(inference.arm_counts(known.where(F.col("experiment_id") == plan.experiment_id)), t.experiment_catalog).first()
        own = got[plan.experiment_id]
        if want is None:
            assert (own.control_users, own.treatment_users, own.p_value) == (0, 0, None)
            continue
        for column in replay.REPLAYED:
            assert own[column] == (pytest.approx(want[column]) if isinstance(want[column], float) else want[column]), column


def test_late_rows_only_overturn(spark):
    plan = catalog(spark, [(e, ARMS, [0.5, 0.5], 0.05, 0.05, 0.8) for e in ("e", "empty")]).withColumn(
        "ends_at", F.lit(arrival(10)))
    # 1,500 shoppers an arm; the treatment converts 20% in time, the control 10%, and 40% only later.
    rows = spark.range(3000).select(
        F.lit("e").alias("experiment_id"), F.col("id").cast("string").alias("user_id"),
        F.when(F.col("id") % 2 == 0, "control").otherwise("treatment").alias("variant"), F.lit(arrival(5)).alias("known_at"),
        F.when(F.col("id") % 20 < F.when(F.col("id") % 2 == 0, 2).otherwise(4), F.lit(arrival(6)))
        .when((F.col("id") % 2 == 0) & (F.col("id") % 20 < 10), F.lit(arrival(12))).alias("purchase_known_at"))
    late = rows.withColumn("purchased", F.col("purchase_known_at").isNotNull().cast("int"))
    in_time = late.withColumn("purchase_known_at", F.when(F.col("purchase_known_at") < F.lit(arrival(10)), F.col("purchase_known_at"))).withColumn(
        "purchased", F.col("purchase_known_at").isNotNull().cast("int"))
    before, after = ({r.experiment_id: r for r in replay.fixed_horizon_decision(x, plan).collect()} for x in (in_time, late))
    assert before["e"][:11] == after["e"][:11] and before["e"].recommendation == inference.SHIP
    assert not before["e"].overturned and after["e"].overturned and after["e"].final_recommendation == inference.HOLD
    assert (after["empty"].control_users, after["empty"].p_value, after["empty"].srm_passed, after["empty"].overturned) == (0, None, False, False)


def test_interaction_of_two_experiments(spark):
    # Purchasers of ten shoppers in each cell (arm of a, arm of b); u has only one experiment.
    cells = {("control", "control"): 2, ("treatment", "control"): 3, ("control", "treatment"): 2, ("treatment", "treatment"): 8}
    rows = [("u", "a", "control", 1)]
    for (a, b), buyers in cells.items():
        for i in range(10):
            rows += [(f"{a}{b}{i}", "a", a, int(i < buyers)), (f"{a}{b}{i}", "b", b, int(i < buyers))]
    uf = spark.createDataFrame(rows, "user_id string, experiment_id string, variant string, purchased int")
    row = safeguards.experiment_interaction(uf).collect()
    assert len(row) == 1 and row[0].users == 40
    assert row[0].lift_in_control == pytest.approx(0.1) and row[0].lift_in_treatment == pytest.approx(0.6)
    error = math.sqrt((0.2 * 0.8 * 3 + 0.3 * 0.7) / 10)
    assert row[0].standard_error == pytest.approx(error) and row[0].z_score == pytest.approx(0.5 / error)
    swapped = safeguards.experiment_interaction(uf.replace({"a": "b", "b": "a"}, subset="experiment_id")).first()
    assert swapped.interaction == pytest.approx(row[0].interaction) and swapped.p_value == pytest.approx(row[0].p_value)


def test_order_value_of_swapped_arms(spark):
    rows = [("e", "control", 1, 10.0), ("e", "control", 1, 30.0), ("e", "control", 0, 0.0), ("e", "treatment", 1, 50.0),
            ("e", "treatment", 1, 30.0), ("none", "control", 0, 0.0), ("none", "treatment", 1, 5.0)]
    uf = spark.createDataFrame(rows, "experiment_id string, variant string, purchased int, revenue double")
    got = {r.experiment_id: r for r in safeguards.order_value_test(uf).collect()}
    e = got["e"]
    # Residuals are -10, 10 and 0 for control, 10 and -10 for treatment, with two purchasers each.
    assert (e.control_value, e.treatment_value, e.diff, e.standard_error) == pytest.approx((20, 40, 20, 10))
    assert (e.z_score, e.ci_low, e.ci_high) == pytest.approx((2, 0.4, 39.6)) and e.p_value == pytest.approx(math.erfc(2 / math.sqrt(2)))
    assert got["none"].control_value is None and got["none"].p_value is None and got["none"].treatment_value == 5
    swapped = safeguards.order_value_test(uf.replace(dict(zip(ARMS, ARMS[::-1])), subset="variant")).where("experiment_id = 'e'").first()
    assert swapped.z_score == pytest.approx(-2) and swapped.p_value == pytest.approx(e.p_value)


def test_latency_percentiles_are_within_the_allowed_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    t = load_raw_tables(spark, data_dir)
    uf = model.user_funnel_of(t).where(F.col("variant").isin(ARMS))
    first = t.funnel_events.groupBy("event_id").agg(F.min_by(F.struct("user_id", "event_at", "received_at"), "received_at").alias("e")).select("e.*")
    delays: dict = {}
    at = F.col("event_at").try_cast("timestamp")
    for r in (first.where(at >= "2000-01-01").join(uf, "user_id")
              .select("experiment_id", F.to_date(at).alias("day"), "variant", (F.col("received_at") - at).alias("delay")).collect()):
        delays.setdefault((r.experiment_id, r.day), {}).setdefault(r.variant, []).append(r.delay.total_seconds())
    got = jobs.delivery_latency_guardrail(spark, data_dir).collect()
    assert len(got) == 2 * len(delays)
    for row in got:
        for arm in ARMS:
            own, estimate = np.array(delays[row.experiment_id, row.event_date].get(arm, [])), row[f"{arm}_seconds"]
            assert row[f"{arm}_events"] == len(own) and (estimate is None) == (not len(own))
            if len(own):
                assert np.mean(own <= estimate + 1e-9) >= (row.percentile - 0.5) / 100
                assert np.mean(own < estimate - 1e-9) <= (row.percentile + 0.5) / 100


def test_discoveries_follow_the_step_up_procedure(spark):
    p = [("e", 0.01), ("e", 0.02), ("e", 0.02), ("e", 0.5), ("e", None), ("f", 0.04), ("g", None)]
    segments = spark.createDataFrame([(e, "device", str(i), v) for i, (e, v) in enumerate(p)],
                                     "experiment_id string, dimension string, segment string, p_value double")
    got = [(r.adjusted_p_value, r.discovered) for r in safeguards.segment_discoveries(segments).orderBy("segment").collect()]
    # Of four tests, the tied ones have rank 3: 4 * 0.02 / 3, which is below 4 * 0.01 / 1.
    tied = pytest.approx(0.08 / 3)
    assert got == [(tied, True), (tied, True), (tied, True), (0.5, False), (None, False), (0.04, True), (None, False)]


def test_discoveries_cover_all_segments(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = jobs.segment_discoveries(spark, data_dir).collect()
    assert len(rows) == readouts.segment_significance(model.user_funnel_of(load_raw_tables(spark, data_dir))).count()
    assert all(r.p_value is None or r.p_value <= r.adjusted_p_value <= 1 for r in rows)


def test_review_can_stop_a_launch_but_not_start_one(spark):
    def table(columns: str, *rows: tuple):
        return spark.createDataFrame(list(rows), f"experiment_id string, {columns}")
    ids = ["good", "held", "bots", "refunds", "fading", "unknown"]
    decisions = table("recommendation string", *[(e, inference.HOLD if e == "held" else inference.SHIP) for e in ids])
    found = review.reviewed(
        decision=decisions,
        assignment_balance=table("passed boolean, silent_p_value double", *[(e, True, 0.5) for e in ids if e != "unknown"]),
        bot_filtered_decision=table("recommendation string", *[(e, inference.HOLD if e in ("held", "bots") else inference.SHIP) for e in ids]),
        refund_rate=table("rate_diff double, p_value double", *[(e, 0.1, 0.001 if e == "refunds" else 0.3) for e in ids]),
        novelty_decay=table("slope_per_week double, p_value double", *[(e, -0.1, 0.001 if e == "fading" else 0.3) for e in ids]))
    got = {r.experiment_id: r for r in found.collect()}
    assert {e for e in ids if got[e].reviewed_recommendation == inference.SHIP} == {"good"}
    assert [got[e][c] for e, c in (("bots", "bots_ok"), ("refunds", "refunds_ok"), ("fading", "novelty_ok"), ("unknown", "split_ok"))] == [False] * 4
    assert got["held"].bots_ok and got["held"].reviewed_recommendation == inference.HOLD


def test_review_stores_its_figures(spark, data_root, scratch_dir):
    t = load_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    rows = review.experiment_review(t, scratch_dir).collect()
    assert len(rows) == model.user_funnel_of(t).select("experiment_id").distinct().count()
    assert set(os.listdir(os.path.join(scratch_dir, "figures"))) == {
        "decision", "assignment_balance", "bot_filtered_decision", "refund_rate", "novelty_decay"}
