"""Funnel-step tests, assignment balance, sequential bounds, and streams over tables of either layout, on made-up rows."""

from __future__ import annotations

import math
import os

import pytest

from liftlab.operators import followups, inference
from liftlab.sources import schemas
from liftlab.streaming import ingest
from liftlab.streaming.feeds import table_stream
from tests.builders import catalog, frame


def test_step_rates_and_test_values(spark):
    # Control: 100 shoppers, 50 view, 20 add, 10 buy. Treatment: 100, 50, 35, 10.
    rows = [("e", arm, int(i < 50), int(i < adds), int(i < 10)) for arm, adds in (("control", 20), ("treatment", 35))
            for i in range(100)]
    uf = spark.createDataFrame(rows, "experiment_id string, variant string, viewed_product int, added_to_cart int, purchased int")
    plan = catalog(spark, [("e", ["control", "treatment"], [0.5, 0.5], 0.02, 0.05, 0.8)])
    got = {r.step: r for r in followups.funnel_step_significance(uf, plan).collect()}
    assert set(got) == {"session_to_view", "view_to_cart", "cart_to_purchase"}
    step = got["view_to_cart"]
    assert (step.control_users, step.control_successes, step.treatment_users, step.treatment_successes) == (50, 20, 50, 35)
    # Pooled rate 0.55: standard error sqrt(0.55 * 0.45 * 2 / 50).
    z = 0.3 / math.sqrt(0.55 * 0.45 * 2 / 50)
    assert step.absolute_lift == pytest.approx(0.3) and step.z_score == pytest.approx(z) and step.significant
    assert got["session_to_view"].z_score == 0 and not got["session_to_view"].significant


def test_balance_counts_shoppers_without_events(spark):
    rows = [(f"u{i}", "e", "control" if i < 40 else "treatment", None) for i in range(100)]
    events = frame(spark, "funnel_events", []).select("user_id").unionAll(
        spark.createDataFrame([(f"u{i}",) for i in range(0, 100, 2)], "user_id string"))
    plan = catalog(spark, [("e", ["control", "treatment"], [0.5, 0.5], 0.02, 0.05, 0.8)])
    row = followups.assignment_balance(frame(spark, "arm_assignments", rows), events, plan).first()
    assert (row.control_assigned, row.treatment_assigned) == (40, 60)
    assert row.chi_square == pytest.approx(4.0) and row.passed
    assert row.control_silent_share == row.treatment_silent_share == 0.5 and row.silent_p_value == pytest.approx(1.0)


def test_zero_planned_share_leaves_other_experiments_alone(spark):
    counts = spark.createDataFrame([("bad", 10, 1, 10, 1), ("good", 10, 1, 10, 1)],
                                   "experiment_id string, control_users long, control_conversions long, "
                                   "treatment_users long, treatment_conversions long")
    arms = ["control", "treatment"]
    plan = catalog(spark, [("bad", arms, [1.0, 0.0], 0.02, 0.05, 0.8), ("good", arms, [0.5, 0.5], 0.02, 0.05, 0.8)])
    got = {r.experiment_id: r for r in inference.sample_ratio_mismatch(counts, plan).collect()}
    assert got["bad"].chi_square is None and not got["bad"].passed
    assert got["good"].chi_square == 0 and got["good"].passed


def test_table_stream_reads_a_file_and_a_folder(spark, data_root, scratch_dir):
    file = os.path.join(data_root, "sf0.001", "funnel_events.parquet")
    folder = os.path.join(scratch_dir, "events.parquet")
    spark.read.parquet(file).repartition(3).write.parquet(folder)
    counts = []
    for name, path in (("a", file), ("b", folder)):
        stream = table_stream(spark, path, schemas.FUNNEL_EVENTS)
        counts.append(ingest.ingest_to_end(stream, os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-ck")).count())
    assert counts[0] == counts[1] == spark.read.parquet(file).select("event_id").distinct().count()


def test_empty_store_leaves_the_event_schema_alone(spark, scratch_dir):
    before = len(schemas.FUNNEL_EVENTS)
    assert ingest.ingested_events(spark, os.path.join(scratch_dir, "none")).count() == 0
    assert len(schemas.FUNNEL_EVENTS) == before
