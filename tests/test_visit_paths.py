"""Visit paths, visit owners, cleaned tables and the nightly run, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from liftlab.operators import inference, model, sessions, visit_paths
from liftlab.operators.components import components
from liftlab.operators.visit_owner import visit_owner
from liftlab.plans import conform, nightly
from liftlab.sources.tables import RawTables
from tests.builders import catalog, frame

ARMS = ["control", "treatment"]


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def text(*when: int) -> str:
    return at(*when).strftime("%Y-%m-%dT%H:%M:%SZ")


def visit_events(spark, visits: list[tuple]):
    """Events of visits (session, shopper, [(name, time)]), each received twice."""
    rows = [(session, user, name, when) for session, user, steps in visits for name, when in steps]
    once = [(i, u, s, name, when.strftime("%Y-%m-%dT%H:%M:%SZ"), when, None) for i, (s, u, name, when) in enumerate(rows)]
    again = [(*row[:5], row[5] + dt.timedelta(days=3), None) for row in once]
    return frame(spark, "funnel_events", once + again)


def arms(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "experiment_id string, user_id string, variant string")


def test_gaps_are_stages_missing_below_a_later_one(spark):
    events = visit_events(spark, [
        ("whole", "u", [("session_start", at(1)), ("product_view", at(1, 1)), ("add_to_cart", at(1, 2))]),
        ("no-start", "u", [("product_view", at(1, 5))]),
        ("jump", "v", [("session_start", at(1, 6)), ("purchase", at(1, 7))]),
        ("start-only", "v", [("session_start", at(2))]), ("stranger", "w", [("purchase", at(1))])])
    uf = arms(spark, [("e", "u", "control"), ("e", "v", "control"), ("f", "v", None)])
    got = {(r.experiment_id, r.variant, r.visit_date.day, r.stage): (r.later_visits, r.missing, r.missing_pct)
           for r in visit_paths.tracking_gaps(uf, sessions.session_funnel(events)).collect()}
    assert got == {
        ("e", "control", 1, "session_start"): (3, 1, 33.33), ("e", "control", 1, "product_view"): (2, 1, 50.0),
        ("e", "control", 1, "add_to_cart"): (1, 1, 100.0), ("e", "control", 1, "begin_checkout"): (1, 1, 100.0),
        ("f", None, 1, "session_start"): (1, 0, 0.0), ("f", None, 1, "product_view"): (1, 1, 100.0),
        ("f", None, 1, "add_to_cart"): (1, 1, 100.0), ("f", None, 1, "begin_checkout"): (1, 1, 100.0)}


def test_orders_are_credited_to_the_last_visit_before_them(spark):
    events = visit_events(spark, [
        ("s1", "u", [("session_start", at(1, 9, 10)), ("purchase", at(1, 9, 50))]), ("s2", "u", [("session_start", at(1, 9, 30))]),
        ("s3", "u", [("session_start", at(1, 9, 30))]), ("s4", "u", [("session_start", at(3))]), ("x", "other", [("purchase", at(1))])])
    orders = frame(spark, "checkout_orders", [
        ("early", "u", text(1, 9, 5), 1.0, "paid", at(1)), ("first", "u", text(1, 9, 20), 2.5, "paid", at(1)),
        ("tie", "u", text(1, 9, 30), None, "paid", at(1)), ("next-day", "u", text(2, 7), 3.0, "paid", at(1)),
        ("exact", "u", text(3), 4.0, "paid", at(1)), ("untimed", "u", "soon", 5.0, "paid", at(1)), ("nobody", "z", text(2), 6.0, "paid", at(1)),
        # A later version moves this order before all visits.
        ("moved", "u", text(4), 7.0, "paid", at(1)), ("moved", "u", text(1), 8.0, "refunded", at(2))])
    got = {r.order_id: r for r in visit_paths.order_visit_credit(orders.unionAll(orders), sessions.session_funnel(events)).collect()}
    assert {k: r.session_id for k, r in got.items()} == {
        "early": None, "first": "s1", "tie": "s3", "next-day": "s3", "exact": "s4", "untimed": None, "nobody": None, "moved": None}
    assert got["first"].visit_purchased == 1 and got["tie"].visit_purchased == 0 and got["early"].visit_started_at is None
    assert got["tie"].revenue is None and float(got["moved"].revenue) == 8.0 and got["untimed"].ordered_at is None


def test_next_steps_cross_hours(spark):
    events = visit_events(spark, [
        ("s", "u", [("search", at(1, 9, 59)), ("product_view", at(1, 10, 1)), ("product_view", at(1, 10, 2)), ("search", at(1, 15))]),
        ("t", "u", [("search", at(2))])])
    got = {(r.event_name, r.next_event_name): (r.times, r.share_pct)
           for r in visit_paths.visit_next_steps(arms(spark, [("e", "u", "control")]), events).collect()}
    assert got == {("search", "product_view"): (1, 33.33), ("search", None): (2, 66.67),
                   ("product_view", "product_view"): (1, 50.0), ("product_view", "search"): (1, 50.0)}


def test_events_without_time_or_name_only_name_the_shopper_of_a_visit(spark):
    rows = [(1, None, "s", "search", text(1, 9), at(1, 9), None), (2, "u", "s", "purchase", "soon", at(1, 10), None),
            (3, None, "s", None, text(1, 9, 5), at(1, 9, 5), None), (4, None, "s", "product_view", text(1, 12), at(1, 12), None),
            (5, None, "t", "search", text(1, 9), at(1, 9), None)]
    got = visit_paths.visit_next_steps(arms(spark, [("e", "u", "control")]), frame(spark, "funnel_events", rows)).collect()
    assert {(r.event_name, r.next_event_name, r.times) for r in got} == {("search", "product_view", 1), ("product_view", None, 1)}


def test_visits_without_a_shopper_are_found_through_guest_ids(spark):
    named = {"direct": ["U1", " u1 "], "via-g1": ["g1"], "also-g1": ["G1", "U1"], "chain-a": ["g2"], "chain-b": ["g2", "g3"],
             "chain-c": ["g3", "U2"], "two": ["U1", "U2"], "shared-a": ["g4", "U1"], "shared-b": ["g4", "U2"], "shared-c": ["g4"],
             "alone": ["g5"], "silent": [None, " "]}
    rows = [(i, user, session, "search", None, at(1), None)
            for i, (session, user) in enumerate((s, u) for s, users in named.items() for u in users)]
    shoppers = frame(spark, "shoppers", [(u, None, None, None, None, at(1)) for u in ("U1", "u2 ", "U3")])
    got = {r.session_id: (r.user_id, r.basis) for r in visit_owner(frame(spark, "funnel_events", rows + rows), shoppers).collect()}
    assert got == {
        "direct": ("U1", "direct"), "via-g1": ("U1", "linked"), "also-g1": ("U1", "direct"), "chain-a": ("U2", "linked"),
        "chain-b": ("U2", "linked"), "chain-c": ("U2", "direct"), "two": (None, "several"), "shared-a": ("U1", "direct"),
        "shared-b": ("U2", "direct"), "shared-c": (None, "unknown"), "alone": (None, "unknown"), "silent": (None, "unknown")}


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(20, 60))}, 1: 1, 2: 1, 3: 1}


def raw_tables(spark, events, shoppers=("U1", "U2", "U3"), assignments=(), orders=(), plan=None) -> RawTables:
    return RawTables(
        plan if plan is not None else catalog(spark, [("e", ["Control ", "treatment"], [0.5, 0.5], 0.02, 0.05, 0.8)]),
        frame(spark, "shoppers", [s if isinstance(s, tuple) else (s, None, None, None, None, at(1)) for s in shoppers]),
        frame(spark, "arm_assignments", list(assignments)), events, frame(spark, "checkout_orders", list(orders)))


def test_cleaned_tables(spark, scratch_dir):
    raw = raw_tables(
        spark, frame(spark, "funnel_events", [(1, "u1", "s", " Search", text(1), at(2), None), (1, "U1", "s", "search", text(1), at(1), None),
                                              (2, None, "s", "search", None, at(1), None), (3, "U9", "s", "search", None, at(1), None)]),
        shoppers=[("U1", "soon", "Email ", "mobile", "us", at(1)), (" u1", None, "social", None, "US", at(2)), ("U2", None, None, None, None, at(1))],
        assignments=[("U1", "e", "Control", text(3)), ("u1 ", "e", "treatment", text(2)), ("U1", "e", "treatment", "never"),
                     ("U1", "e", "holdout", text(1)), ("U1", "other", "control", text(1)), ("U2", "e", None, text(1))],
        orders=[("o", "U1", text(1), 5.0, "PAID", at(1)), ("o", "U1", text(1), 5.0, "refunded", at(2)), ("p", " ", text(1), 1.0, "paid", at(1))])
    got = {r.table_name: tuple(r)[1:] for r in conform.conform_tables(raw, os.path.join(scratch_dir, "a")).collect()}
    # rows, repaired, quarantined, duplicates, kept
    assert got == {"shoppers": (3, 2, 0, 1, 2), "arm_assignments": (6, 2, 3, 2, 1), "funnel_events": (4, 1, 2, 1, 1),
                   "checkout_orders": (3, 2, 1, 1, 1)}

    def stored(kind: str, table: str, run: str = "a"):
        return spark.read.parquet(os.path.join(scratch_dir, run, kind, table))
    shopper = stored("clean", "shoppers").where("user_id = 'U1'").first()
    assert (shopper.acquisition_channel, shopper.country, shopper.signup_at) == ("social", "US", None)
    assert stored("clean", "arm_assignments").first().variant == "treatment" and stored("clean", "checkout_orders").first().status == "refunded"
    assert stored("clean", "funnel_events").first().received_at == dt.datetime(2026, 3, 1)
    reasons = {(r.user_id, r.reason) for t in conform.KEYS for r in stored("quarantine", t).select("user_id", "reason").collect()}
    assert reasons == {("U1", "unplanned_arm"), ("U2", "unplanned_arm"), (None, "no_user_id"), ("U9", "unknown_shopper")}
    conform.conform_tables(raw, os.path.join(scratch_dir, "b")).collect()
    for table in conform.KEYS:
        assert sorted(map(str, stored("clean", table).collect())) == sorted(map(str, stored("clean", table, "b").collect()))


def test_cleaning_sorts_no_input_split(spark, scratch_dir, monkeypatch):
    """A write into a folder per value has every task sort its rows, with all of them in memory."""
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    raw = raw_tables(spark, frame(spark, "funnel_events", [(1, "u1", "s", "search", None, at(1), None), (2, None, "s", "search", None, at(1), None)]))
    got = {r.table_name: r.kept for r in conform.conform_tables(raw, scratch_dir).collect()}
    assert got == {"shoppers": 3, "arm_assignments": 0, "funnel_events": 1, "checkout_orders": 0}


@pytest.fixture()
def nights(spark) -> RawTables:
    """Twelve shoppers who arrive over four nights, with profiles, assignments and purchases known at different times."""
    users = [f"U{i}" for i in range(12)]
    events = [(i, u, f"s{i}", "search", None, at(1 + i % 3, 5), None) for i, u in enumerate(users)]
    events += [(20 + i, u, f"s{i}", "purchase", None, at(2 + i % 4, 23), None) for i, u in enumerate(users) if i % 2]
    events += [(20 + i, u, f"s{i}", "purchase", None, at(5), None) for i, u in enumerate(users) if i % 2]
    assignments = [(u, "e", ARMS[i // 6], text(1 + i % 2)) for i, u in enumerate(users)]
    assignments += [("U0", "e", "treatment", text(4)), ("U1", "e", "treatment", None), ("U11", "late", "control", text(4))]
    return raw_tables(spark, frame(spark, "funnel_events", events), assignments=assignments,
                      shoppers=[(u, None, None, None, None, at(1 if i < 9 else 3)) for i, u in enumerate(users)],
                      plan=catalog(spark, [("e", ARMS, [0.5, 0.5], 0.02, 0.05, 0.8)]))


def test_nights_one_by_one_equal_all_at_once(spark, nights, scratch_dir):
    at_once = nightly.take_in(nights, os.path.join(scratch_dir, "once"), None, dt.date(2026, 3, 5)).collect()
    store, before = os.path.join(scratch_dir, "nightly"), None
    for day in (1, 2, 3, 4, 5):
        night = dt.date(2026, 3, day)
        log = nightly.take_in(nights, store, before, night)
        before = night
    by_night = log.collect()
    # Nothing was received on 4 March, so that date is no night.
    assert sorted(by_night) == sorted(at_once) and {r.run_date.day for r in by_night} == {1, 2, 3, 5}
    # A night taken in again changes nothing.
    assert sorted(nightly.take_in(nights, store, dt.date(2026, 3, 2), dt.date(2026, 3, 3)).collect()) == sorted(at_once)
    for row in by_night:
        end = F.lit(dt.datetime.combine(row.run_date, dt.time()) + dt.timedelta(days=1))
        known = model.user_funnel(
            nights.arm_assignments.where(F.col("assigned_at").try_cast("timestamp") < end), nights.shoppers.where(F.col("updated_at") < end),
            nights.funnel_events.where(F.col("received_at") < end), nights.checkout_orders)
        want = inference.arm_counts(known).where(F.col("experiment_id") == row.experiment_id).first()
        assert (row.control_users, row.control_conversions, row.treatment_users, row.treatment_conversions) == tuple(want)[1:]
    outcomes = nightly.current_outcomes(spark, store)
    assert outcomes.where("known_at is not null").groupBy("experiment_id").count().collect() == model.user_funnel_of(nights).where(
        "assigned_at is not null").groupBy("experiment_id").count().collect()


def test_a_changed_recommendation_is_marked(spark):
    # The treatment's lead is known from night 2 on, and gone on night 4.
    rows = [("e", dt.date(2026, 3, 1), 2000, 200, 2000, 200), ("e", dt.date(2026, 3, 2), 0, 0, 0, 200), ("e", dt.date(2026, 3, 4), 0, 300, 0, 0)]
    entered = spark.createDataFrame(rows, "experiment_id string, night date, " + ", ".join(f"{c} long" for c in nightly.COUNTS))
    dates = spark.createDataFrame([(dt.date(2026, 3, d),) for d in (1, 2, 3, 4)], "night date")
    plan = catalog(spark, [("e", ARMS, [0.5, 0.5], 0.05, 0.05, 0.8)])
    got = nightly.decisions_by_night(entered, dates, plan).orderBy("run_date").collect()
    assert [r.recommendation == inference.SHIP for r in got] == [False, True, True, False]
    assert [r.changed for r in got] == [False, True, False, True]
