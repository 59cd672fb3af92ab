"""Plans stay in the JVM, never pair rows blindly, and read only the columns they use."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from liftlab.plans import jobs
from liftlab.streaming import arrivals, outcomes
from liftlab.streaming.feeds import per_batch

PLANNED_JOBS = [
    "user_funnel", "funnel_summary", "experiment_summary", "segment_results", "daily_experiment_results",
    "segment_explorer", "segment_cube", "experiment_decision", "multi_arm_comparisons", "srm_by_day",
    "covariate_balance", "cumulative_daily_lift", "power_curve", "detectable_effect", "revenue_welch_test",
    "guardrail_refund_rate", "bot_filtered_decision", "weekly_cohort_lift", "novelty_decay_test", "check_variant_domain",
    "check_primary_keys", "check_single_assignment", "check_both_variants", "time_quarantine",
    "orphan_references", "late_arrivals", "duplicate_deliveries", "session_funnel", "headline_kpis",
    "funnel_stage_reach", "funnel_step_lift", "daily_trend", "scorecard", "largest_funnel_drop",
    "effect_consistency", "segment_significance", "pre_assignment_activity", "purchase_order_reconciliation",
    "experiment_overlap", "top_event_users", "time_to_purchase_quantiles", "approx_daily_active_users",
    "revenue_winsorized_per_user", "bootstrap_lift_interval", "revenue_bootstrap_interval", "assign_variants",
    "conversion_curve", "weekly_retention", "exposed_lift", "activity_adjusted_lift", "fixed_horizon_decision",
    "experiment_interaction", "order_value_test", "delivery_latency_guardrail", "segment_discoveries",
    "tracking_gaps", "order_visit_credit", "visit_next_steps", "experiment_runtime_estimate",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


def test_scans_are_pruned(spark, data_root):
    plan = _plan(jobs.funnel_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "user_agent" not in plan and "received_at" not in plan
    assert "ReadSchema: struct<user_id:string,event_name:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


@pytest.mark.parametrize("name", ["bot_filtered_decision", "experiment_runtime_estimate", "exposed_lift",
                                  "experiment_interaction", "user_funnel"])
def test_events_are_read_once(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("funnel_events.parquet") == 1


@pytest.mark.parametrize("name", ["exposed_lift", "activity_adjusted_lift", "delivery_latency_guardrail"])
def test_busy_shoppers_are_split_in_the_join(spark, data_root, name):
    """Where raw events meet assignments, adaptive execution may split one shopper's events over several tasks."""
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("name", ["duplicate_deliveries", "top_event_users", "visit_next_steps", "late_arrivals"])
def test_events_are_dealt_out_before_repeats_are_removed(spark, data_root, name):
    """Nearly all event ids differ, so a task that combined its input split would hold or sort all of it."""
    lines = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")), "simple").splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "event_id#" in line]
    assert scans
    for i in scans:
        dealt = max(k for k in range(i) if "Exchange hashpartitioning(event_id#" in lines[k])
        assert not [line for line in lines[dealt:i] if "Aggregate" in line or "Sort" in line]


def test_next_steps_read_the_events_of_visits_once(spark, data_root):
    plan = _plan(jobs.visit_next_steps(spark, os.path.join(data_root, "sf0.001")))
    # The other read is for the shoppers' outcomes.
    assert plan.count("funnel_events.parquet") == 2


@pytest.mark.parametrize("name, module, columns", [
    ("streaming_event_time_windows", arrivals, [{"window_start", "received_at"}]),
    ("streaming_hourly_arrivals", arrivals, [{"event_id", "received_at", "event_name"}]),
    ("streaming_funnel_summary", outcomes, [{"user_id", "event_name"}, {"order_id", "user_id", "revenue", "updated_at"}]),
    ("streaming_user_outcomes", outcomes, [{"user_id", "event_name"}, {"order_id", "user_id", "revenue", "updated_at"}])])
def test_streams_keep_only_the_columns_they_use(spark, data_root, monkeypatch, name, module, columns):
    seen = []

    def noted(handler):
        return per_batch(lambda batch, batch_id: (seen.append(set(batch.columns)), handler(batch, batch_id)))
    monkeypatch.setattr(module, "per_batch", noted)
    getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert seen == columns


def test_outcome_streams_read_each_batch_from_its_files(spark, data_root, monkeypatch):
    """Each batch is read once, so keeping its rows in memory would only add to the largest task."""
    plans, write = [], outcomes.write_batch

    def noted(df, store, batch_id):
        plans.append(_plan(df))
        write(df, store, batch_id)
    monkeypatch.setattr(outcomes, "write_batch", noted)
    jobs.streaming_user_outcomes(spark, os.path.join(data_root, "sf0.001"))
    assert len(plans) == 2
    assert not [plan for plan in plans if "InMemory" in plan]
