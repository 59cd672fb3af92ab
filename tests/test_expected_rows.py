"""Reports on a handful of made-up shoppers, with every returned row worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from liftlab.operators import followups, inference, metrics, model, readouts
from liftlab.plans import pipeline
from tests.builders import catalog, frame

ARMS = ["control", "treatment"]


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    """Four shoppers: a and b in control, c in treatment, d assigned but without events; x has no profile."""
    return {
        "arm_assignments": frame(spark, "arm_assignments", [
            ("a", "e", "treatment", "2026-03-02T00:00:00Z"), ("a", "e", "control", "2026-03-01T00:00:00Z"),
            ("b", "e", "control", "2026-03-01T23:30:00-01:00"), ("c", "e", "treatment", "2026-03-02T00:00:00Z"),
            ("d", "e", "control", None), ("x", "e", "control", None)]),
        "shoppers": frame(spark, "shoppers", [
            ("a", None, "email", "mobile", "US", at(1)), ("a", None, "email", "desktop", "US", at(2)),
            ("b", None, "social", "mobile", "DE", at(1)), ("c", None, None, "mobile", "US", at(1)), ("d", None, "email", None, None, at(1))]),
        "funnel_events": frame(spark, "funnel_events", [
            (i, u, "s", name, None, at(1), None) for i, (u, name) in enumerate([
                ("a", "session_start"), ("a", "product_view"), ("a", "purchase"), ("b", "Purchase"), ("c", "session_start"),
                ("c", "product_view"), ("c", "add_to_cart"), ("x", "purchase"), (None, "purchase")])]),
        "checkout_orders": frame(spark, "checkout_orders", [
            ("o1", "a", None, 10.10, "paid", at(1)), ("o1", "a", None, 7.05, "refunded", at(3)), ("o1", "a", None, 10.10, "paid", at(1)),
            ("o2", "a", None, None, "paid", at(1)), ("o3", "b", None, 0.1, "paid", at(1)), ("o4", "b", None, 0.2, "paid", at(1)),
            ("o5", "moved", None, 5.0, "paid", at(1)), ("o5", "z", None, 5.0, "paid", at(2))]),
    }


def rows(df) -> set:
    return set(map(tuple, df.collect()))


def test_revenue_counts_each_order_in_its_latest_version(shop):
    assert rows(model.user_revenue(shop["checkout_orders"])) == {
        ("a", 2, Decimal("7.05")), ("b", 2, Decimal("0.30")), ("z", 1, Decimal("5.00"))}


def test_assigned_profiles(shop):
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    late = dt.datetime(2026, 3, 2, 0, 30)
    profiles = model.assigned_profiles(shop["arm_assignments"], shop["shoppers"])
    expected = {("e", "a", "email", "desktop", "US", "control", first), ("e", "b", "social", "mobile", "DE", "control", late),
                ("e", "c", None, "mobile", "US", "treatment", second), ("e", "d", "email", None, None, "control", None)}
    assert rows(profiles) == expected
    active = model.assigned_active(shop["arm_assignments"], shop["shoppers"], shop["funnel_events"])
    flags = {"a": (1, 1, 0, 1), "b": (0, 0, 0, 0), "c": (1, 1, 1, 0)}
    assert rows(active) == {(*row, *flags[row[1]]) for row in expected if row[1] in flags}


def test_model_views(spark, shop):
    uf = model.user_funnel(**shop)
    pipeline.register_model_views(uf)
    assert {r.user_id: (r.purchased, r.revenue) for r in spark.table("user_funnel").collect()} == {
        "a": (1, Decimal("7.05")), "b": (0, Decimal("0.30")), "c": (0, Decimal("0.00"))}
    got = {r.variant: (r.sessions, r.product_views, r.carts, r.purchases) for r in spark.sql("select * from funnel_summary").collect()}
    assert got == {"control": (2, 1, 0, 1), "treatment": (1, 1, 1, 0)}
    assert spark.table("segment_results").count() == 3


def test_stage_reach_and_daily_trend(shop):
    uf = model.user_funnel(**shop)
    stages = ("sessions", "product_views", "carts", "purchases")
    counts = {"control": ((2, 100.0), (1, 50.0), (0, 0.0), (1, 50.0)), "treatment": ((1, 100.0), (1, 100.0), (1, 100.0), (0, 0.0))}
    assert rows(readouts.funnel_stage_reach(metrics.funnel_summary(uf))) == {
        ("e", arm, stage, number, *own) for arm, reached in counts.items() for number, (stage, own) in enumerate(zip(stages, reached), 1)}
    trend = {tuple(r) for r in readouts.daily_trend(metrics.daily_experiment_results(uf)).collect()}
    # Date, both percentages, and their difference.
    assert trend == {("e", dt.date(2026, 3, 1), 100.0, None, None), ("e", dt.date(2026, 3, 2), 0.0, 0.0, 0.0)}


@pytest.fixture(scope="module")
def dated(spark):
    """Two days: 100 and 100 shoppers with 10 and 20 purchases, then 100 and 300 with 10 and 60."""
    made = []
    for day, arm, users, buyers in ((1, "control", 100, 10), (1, "treatment", 100, 20), (2, "control", 100, 10), (2, "treatment", 300, 60)):
        made += [("e", arm, at(day), "mobile" if i % 2 else "desktop", "email", int(i < buyers)) for i in range(users)]
    return spark.createDataFrame(made, "experiment_id string, variant string, assigned_at timestamp, device string, "
                                       "acquisition_channel string, purchased int")


@pytest.fixture(scope="module")
def plan(spark):
    return catalog(spark, [("e", ARMS, [0.5, 0.5], 0.1, 0.05, 0.8)])


def z_of(nc: int, xc: int, nt: int, xt: int) -> float:
    pooled = (xc + xt) / (nc + nt)
    return (xt / nt - xc / nc) / math.sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nt))


def test_cumulative_lift_and_its_sequential_bound(dated, plan):
    got = {r.experiment_date.day: r for r in inference.cumulative_daily_lift(dated).collect()}
    assert tuple(got[2])[2:6] == (200, 20, 400, 80) and tuple(got[1])[2:6] == (100, 10, 100, 20)
    assert got[2].absolute_lift == pytest.approx(0.1) and got[2].z_score == pytest.approx(z_of(200, 20, 400, 80))
    bounds = {r.experiment_date.day: r for r in followups.sequential_lift_bound(dated, plan).collect()}
    for day, (nc, xc, nt, xt) in {1: (100, 10, 100, 20), 2: (200, 20, 400, 80)}.items():
        pooled = (xc + xt) / (nc + nt)
        v, t = pooled * (1 - pooled) * (1 / nc + 1 / nt), 0.1 ** 2
        bound = math.sqrt(v * (v + t) / t * (math.log((v + t) / v) + 2 * math.log(1 / 0.05)))
        assert bounds[day].bound == pytest.approx(bound) and bounds[day].ci_low == pytest.approx(0.1 - bound)
        assert bounds[day].crossed == (bound < 0.1)


def test_split_by_day(dated, plan):
    got = {r.experiment_date.day: r for r in inference.srm_by_day(dated, plan).collect()}
    assert (got[1].chi_square, got[1].p_value, got[1].passed) == (0, 1, True)
    # 100 and 300 shoppers where 200 each were planned.
    assert got[2].chi_square == pytest.approx(100) and got[2].p_value == pytest.approx(math.erfc(math.sqrt(50))) and not got[2].passed


def test_power_curve(dated, plan):
    got = {r.mde: r for r in inference.power_curve(inference.arm_counts(dated), plan, mdes=(0.05, 0.1)).collect()}
    za, zb, b = 1.959963984540054, 0.8416212335729143, 0.1
    for mde, row in got.items():
        q, m = b + mde, b + mde / 2
        need = math.ceil((za * math.sqrt(2 * m * (1 - m)) + zb * math.sqrt(b * (1 - b) + q * (1 - q))) ** 2 / mde ** 2)
        assert row.required_users_per_variant == need and row.powered == (200 >= need)
    assert [got[m].powered for m in (0.05, 0.1)] == [False, True]


def test_segments(dated):
    got = {(r.dimension, r.segment): r for r in readouts.segment_significance(dated).collect()}
    assert set(got) == {("device", "mobile"), ("device", "desktop"), ("acquisition_channel", "email")}
    whole, half = got["acquisition_channel", "email"], got["device", "mobile"]
    assert tuple(whole)[3:7] == (200, 20, 400, 80) and tuple(half)[3:7] == (100, 10, 200, 40)
    assert half.z_score == pytest.approx(z_of(100, 10, 200, 40)) and half.p_value == pytest.approx(math.erfc(half.z_score / math.sqrt(2)))
    assert half.significant == (half.p_value < 0.05) and whole.significant
