"""The outcome model and summaries on seven made-up shoppers covering edge cases.

U1 repeats an event; U2's offset moves its assignment to the next UTC day and
it has an order but no purchase event; U3 fires every stage, purchases twice
and has two orders (a half-cent tie in average order value); U4 skips to
purchase; U5 has no events (left out); U6 fires only an unknown event (kept
with zeros); U7 has events but no assignment (left out).
"""

from __future__ import annotations

import datetime as dt

import pytest

from liftlab.operators import inference, metrics, model
from tests.builders import catalog, frame

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture()
def tables(spark):
    shoppers = frame(spark, "shoppers", [
        (f"U{i}", "2026-01-01T00:00:00Z", "organic", "mobile", "US", T0) for i in range(1, 8)])
    assignments = frame(spark, "arm_assignments", [
        ("U1", "e1", "control", "2026-01-05T10:00:00Z"),
        ("U2", "e1", "control", "2026-01-05T23:30:00-05:00"),
        ("U3", "e1", "treatment", "2026-01-05T11:00:00Z"),
        ("U4", "e1", "treatment", "2026-01-06T09:00:00Z"),
        ("U5", "e1", "treatment", "2026-01-06T09:00:00Z"),
        ("U6", "e1", "treatment", "2026-01-05T12:00:00Z"),
    ])
    ev = []
    for uid, names in (("U1", ["session_start", "product_view", "product_view"]), ("U2", ["session_start"]),
                       ("U3", ["session_start", "product_view", "add_to_cart", "purchase", "purchase"]),
                       ("U4", ["purchase"]), ("U6", ["wishlist_add"]), ("U7", ["session_start"])):
        for name in names:
            ev.append((len(ev) + 1, uid, f"S-{uid}", name, "2026-01-07T10:00:00Z", T0, "agent"))
    events = frame(spark, "funnel_events", ev)
    orders = frame(spark, "checkout_orders", [
        ("O1", "U2", "2026-01-07T10:00:00Z", 5.00, "paid", T0),
        ("O2", "U3", "2026-01-07T10:00:00Z", 10.00, "paid", T0),
        ("O3", "U3", "2026-01-07T10:00:00Z", 20.01, "paid", T0),
    ])
    return assignments, shoppers, events, orders


def test_user_funnel_rows(tables):
    uf = model.user_funnel(*tables)
    rows = {r.user_id: r for r in uf.collect()}
    assert sorted(rows) == ["U1", "U2", "U3", "U4", "U6"]
    assert (rows["U6"].started_session, rows["U6"].purchased) == (0, 0)
    assert float(rows["U3"].revenue) == 30.01 and float(rows["U2"].revenue) == 5.0
    assert rows["U2"].assigned_at == dt.datetime(2026, 1, 6, 4, 30)


def test_funnel_and_experiment_summary(tables):
    uf = model.user_funnel(*tables)
    fs = {r.variant: r for r in metrics.funnel_summary(uf).collect()}
    assert (fs["control"].sessions, fs["control"].product_views, fs["control"].carts, fs["control"].purchases) == (2, 1, 0, 0)
    assert (fs["control"].session_to_view_pct, fs["control"].view_to_cart_pct, fs["control"].cart_to_purchase_pct) == (50.0, 0.0, None)
    assert (fs["treatment"].sessions, fs["treatment"].product_views, fs["treatment"].carts, fs["treatment"].purchases) == (3, 1, 1, 2)
    assert (fs["treatment"].session_to_view_pct, fs["treatment"].view_to_cart_pct, fs["treatment"].cart_to_purchase_pct) == (33.33, 100.0, 200.0)
    es = {r.variant: r for r in metrics.experiment_summary(uf).collect()}
    assert es["control"].conversion_rate == 0.0 and es["treatment"].conversion_rate == 0.6667
    assert (float(es["control"].revenue), es["control"].revenue_per_user, es["control"].average_order_value) == (5.0, 2.5, None)
    assert (float(es["treatment"].revenue), es["treatment"].revenue_per_user, es["treatment"].average_order_value) == (30.01, 10.0, 15.01)


def test_daily_results_use_utc_dates(tables):
    uf = model.user_funnel(*tables)
    got = {(str(r.experiment_date), r.variant): (r.assigned_users, r.purchasers, r.revenue_per_user)
           for r in metrics.daily_experiment_results(uf).collect()}
    assert got == {("2026-01-05", "control"): (1, 0, 0.0), ("2026-01-05", "treatment"): (2, 1, 15.01),
                   ("2026-01-06", "control"): (1, 0, 5.0), ("2026-01-06", "treatment"): (1, 1, 0.0)}


def test_zero_control_rate_holds(spark, tables):
    uf = model.user_funnel(*tables)
    cat = catalog(spark, [("e1", ["control", "treatment"], [0.5, 0.5], 0.025, 0.05, 0.8)])
    r = inference.decision(inference.arm_counts(uf), cat).collect()[0]
    assert r.required_users_per_variant is None and r.recommendation == inference.HOLD


def test_repeating_events_and_repartitioning_change_nothing(tables):
    assignments, shoppers, events, orders = tables
    base = sorted(model.user_funnel(*tables).collect())
    noisy = sorted(model.user_funnel(assignments.repartition(3), shoppers.union(shoppers),
                                     events.union(events).repartition(5), orders).collect())
    assert base == noisy


def test_segments_sum_to_totals(spark, data_root):
    from liftlab.plans import jobs
    d = f"{data_root}/sf0.001"
    uf = jobs.user_funnel(spark, d)
    totals = {(r.experiment_id, r.variant): r.users for r in metrics.experiment_summary(uf).collect()}
    by_device: dict = {}
    for r in metrics.segment_results(uf).collect():
        by_device[(r.experiment_id, r.variant)] = by_device.get((r.experiment_id, r.variant), 0) + r.users
    assert by_device == totals
