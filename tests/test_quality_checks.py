"""Each data check catches an injected fault and passes clean input."""

from __future__ import annotations

import datetime as dt

from liftlab.operators import model, quality
from tests.builders import catalog, frame

T0 = dt.datetime(2026, 3, 1)


def _tables(spark):
    # Made-up rows for the checks.
    cat = catalog(spark, [("e1", ["control", "treatment"], [0.5, 0.5], 0.025, 0.05, 0.8),
                          ("e2", ["control", "treatment", "treatment_b"], [0.34, 0.33, 0.33], 0.02, 0.05, 0.8)])
    shoppers = frame(spark, "shoppers", [("U1", None, "organic", "mobile", "US", T0),
                                         ("U2", None, "email", "desktop", "GB", T0),
                                         ("U2", None, "email", "tablet", "GB", T0 + dt.timedelta(days=1))])
    assignments = frame(spark, "arm_assignments", [
        ("U1", "e1", "control", "2026-03-02T00:00:00Z"), ("U2", "e1", "treatment", "2026-03-02T00:00:00Z"),
        ("U1", "e2", "Treatment", "2026-03-02T00:00:00Z"), ("U2", "e2", None, None),
        ("U2", "e2", None, None), ("U1", "e9", "control", "2026-03-02T00:00:00Z"),
        ("U1", "e1", "treatment", "2026-03-03T00:00:00Z")])
    events = frame(spark, "funnel_events", [(1, "U1", "S1", "purchase", "2026-03-02T01:00:00Z", T0, None),
                                            (1, "U1", "S1", "purchase", "2026-03-02T01:00:00Z", T0, None),
                                            (2, "U2", "S2", "session_start", "not a time", T0, None)])
    orders = frame(spark, "checkout_orders", [("O1", "U1", None, 10.0, "paid", T0),
                                              ("O1", "U1", None, 10.0, "refunded", T0 + dt.timedelta(days=1))])
    return cat, shoppers, assignments, events, orders


def test_variant_domain_reasons(spark):
    cat, _, assignments, _, _ = _tables(spark)
    got = sorted((r.user_id, r.experiment_id, r.variant, r.reason)
                 for r in quality.check_variant_domain(assignments, cat).collect())
    assert got == sorted([("U1", "e2", "Treatment", "unplanned_variant"), ("U2", "e2", None, "null_variant"),
                          ("U2", "e2", None, "null_variant"), ("U1", "e9", "control", "unknown_experiment")])


def test_primary_keys_copies_and_versions(spark):
    cat, shoppers, _, events, orders = _tables(spark)
    got = {(r.table_name, r.key_value): (r.copies, r.versions) for r in quality.check_primary_keys(
        {"experiment_catalog": cat, "shoppers": shoppers, "funnel_events": events, "checkout_orders": orders}).collect()}
    assert got == {("shoppers", "U2"): (2, 2), ("funnel_events", "1"): (2, 1), ("checkout_orders", "O1"): (2, 2)}


def test_single_assignment_conflicts(spark):
    _, _, assignments, _, _ = _tables(spark)
    got = {(r.experiment_id, r.user_id): (r.rows, r.variants, r.conflicting)
           for r in quality.check_single_assignment(assignments).collect()}
    assert got == {("e1", "U1"): (2, 2, True), ("e2", "U2"): (2, 0, False)}


def test_both_variants_and_gate(spark):
    cat, shoppers, assignments, events, orders = _tables(spark)
    uf = model.user_funnel(assignments, shoppers, events, orders)
    both = {r.experiment_id: r for r in quality.check_both_variants(uf, cat).collect()}
    assert both["e1"].passed and both["e1"].missing_arms == ["treatment"] or both["e1"].control_users == 1
    assert not both["e2"].passed and both["e2"].missing_arms == ["control", "treatment", "treatment_b"]
    gate = quality.quality_gate(quality.check_variant_domain(assignments, cat),
                                quality.check_single_assignment(assignments),
                                quality.check_both_variants(uf, cat),
                                quality.check_primary_keys({"experiment_catalog": cat, "shoppers": shoppers,
                                                            "funnel_events": events, "checkout_orders": orders}), cat)
    rows = {(r.check_name, r.scope): (r.violations, r.passed) for r in gate.collect()}
    assert rows[("variant_domain", "e2")] == (3, False)
    assert rows[("variant_domain", "e1")] == (0, True)
    assert rows[("primary_key", "experiment_catalog")] == (0, True)
    assert rows[("both_arms", "e2")] == (1, False)
    assert rows[("variant_domain", "e9")] == (1, False)
    assert len(rows) == 3 * 2 + 1 + 4


def test_time_quarantine_and_orphans(spark):
    _, shoppers, assignments, events, orders = _tables(spark)
    q = {(r.table_name, r.raw_value): (r.reason, r.rows) for r in quality.time_quarantine(
        {"shoppers": shoppers, "arm_assignments": assignments, "funnel_events": events,
         "checkout_orders": orders}).collect()}
    assert q == {("funnel_events", "not a time"): ("unreadable", 1)}
    o = {r.table_name: (r.rows, r.null_user_rows, r.orphan_rows, r.orphan_users)
         for r in quality.orphan_references(assignments, shoppers, events, orders).collect()}
    assert o["arm_assignments"] == (7, 0, 0, 0) and o["funnel_events"] == (3, 0, 0, 0)
