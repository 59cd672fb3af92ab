"""Report jobs over a data folder of raw tables.

Each function loads the raw tables of `data_dir` lazily, composes operators
and returns the result DataFrame without running it. Column pruning and
filters reach the Parquet scans, so a job reads only the columns it uses.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.times import utc_date
from liftlab.operators import (after_assignment, arrivals, assignment, diagnostics, followups, inference, metrics, model,
                               quality, readouts, replay, resampling, safeguards, sessions, visit_paths)
from liftlab.operators import visit_owner as owners
from liftlab.plans import conform, nightly, pipeline, review
from liftlab.session import materialize, new_run_dir, publish
from liftlab.sources import exports, schemas
from liftlab.sources.csv_io import table_row_counts
from liftlab.streaming import arrivals as stream_arrivals
from liftlab.streaming import ingest, outcomes
from liftlab.streaming.feeds import table_stream
from liftlab.sources.tables import load_raw_tables, read_table, table_path


def _uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_funnel over the raw tables of a data folder."""
    return model.user_funnel_of(load_raw_tables(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment catalog of a data folder."""
    return read_table(spark, data_dir, "experiment_catalog")


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """First assignments of known shoppers, with their profiles."""
    return model.assigned_profiles(read_table(spark, data_dir, "arm_assignments"), read_table(spark, data_dir, "shoppers"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """arm_counts over the outcome rows of a data folder."""
    return inference.arm_counts(_uf(spark, data_dir))


# --- outcome model -------------------------------------------------------

def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, whether they ever fired each funnel stage event."""
    return model.event_flags(read_table(spark, data_dir, "funnel_events"))


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, current orders and their exact revenue."""
    return model.user_revenue(read_table(spark, data_dir, "checkout_orders"))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome row per experiment and assigned, known, active shopper."""
    return _uf(spark, data_dir)


def join_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """First assignment per experiment and shopper, with the shopper's current profile."""
    t = load_raw_tables(spark, data_dir)
    return model.assigned_profiles(t.arm_assignments, t.shoppers)


def join_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned, known shoppers with their stage flags; shoppers without events drop out."""
    t = load_raw_tables(spark, data_dir)
    return model.assigned_active(t.arm_assignments, t.shoppers, t.funnel_events)


def join_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome rows with revenue attached (0 for shoppers without orders)."""
    return _uf(spark, data_dir)


def join_assignment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows with their UTC assignment date, the key of the daily cohorts."""
    return metrics.with_experiment_date(_uf(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table."""
    return table_row_counts(load_raw_tables(spark, data_dir).as_dict())


def model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers user_funnel and the five summaries as named views; returns each view's row count."""
    uf = _uf(spark, data_dir)
    pipeline.register_model_views(uf)
    names = ["user_funnel", *pipeline.SUMMARY_BUILDERS]
    counts = table_row_counts({name: spark.table(name) for name in names})
    return counts.withColumnRenamed("table_name", "view_name")


# --- summaries -----------------------------------------------------------

def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: users reaching each stage and the three step-through percentages."""
    return metrics.funnel_summary(_uf(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: users, purchasers, conversion rate, revenue and per-user and per-purchaser revenue."""
    return metrics.experiment_summary(_uf(spark, data_dir))


def segment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, device and arm: users, purchasers, conversion percent and revenue per user, ordered."""
    return metrics.segment_results(_uf(spark, data_dir))


def acquisition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, acquisition channel and arm: the segment metrics, ordered."""
    return metrics.acquisition_results(_uf(spark, data_dir))


def country_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, country and arm: the segment metrics, ordered."""
    return metrics.country_results(_uf(spark, data_dir))


def daily_experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, UTC assignment date and arm: assigned users and their lifetime outcomes, ordered."""
    return metrics.daily_experiment_results(_uf(spark, data_dir))


def segment_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device cuts, channel cuts and all users per experiment and arm in one long table."""
    return metrics.segment_explorer(_uf(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, purchasers and revenue for every subset of device, channel and country, subtotals included."""
    return metrics.segment_cube(_uf(spark, data_dir))


# --- experiment statistics -----------------------------------------------

def arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, users and purchasers of control and treatment side by side."""
    return _counts(spark, data_dir)


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, both conversion rates with absolute and relative lift."""
    return inference.conversion_lift(_counts(spark, data_dir))


def two_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the pooled two-sided z-test of treatment against control at the planned alpha."""
    return inference.two_proportion_test(_counts(spark, data_dir), _catalog(spark, data_dir))


def lift_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the unpooled Wald interval of the absolute lift (multiplier 1.96)."""
    return inference.lift_confidence_interval(_counts(spark, data_dir))


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the chi-square test of the arm sizes against the planned split."""
    return inference.sample_ratio_mismatch(_counts(spark, data_dir), _catalog(spark, data_dir))


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, users per arm needed to detect the planned effect from the observed control rate."""
    return inference.required_sample_size(_counts(spark, data_dir), _catalog(spark, data_dir))


def power_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, whether the smaller arm has reached the required sample size."""
    return inference.power_check(_counts(spark, data_dir), _catalog(spark, data_dir))


def experiment_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision record per experiment, computed without storing anything."""
    return inference.decision(_counts(spark, data_dir), _catalog(spark, data_dir))


def multi_arm_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, every non-control arm compared with control (rates, lift, z-test, interval)."""
    return inference.multi_arm_comparisons(_uf(spark, data_dir), _catalog(spark, data_dir))


def srm_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and assignment day, the sample-ratio test of that day's arm sizes."""
    return inference.srm_by_day(_uf(spark, data_dir), _catalog(spark, data_dir))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and shopper attribute, a chi-square test that the attribute's mix matches across arms."""
    return inference.covariate_balance(_uf(spark, data_dir))


def cumulative_daily_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and day, lift and z-test on everyone assigned so far, to show how peeking moves."""
    return inference.cumulative_daily_lift(_uf(spark, data_dir))


def funnel_step_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and funnel step, whether treatment changed the step-through rate."""
    return followups.funnel_step_significance(_uf(spark, data_dir), _catalog(spark, data_dir))


def assignment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, whether all assigned shoppers match the planned split and leave events alike."""
    t = load_raw_tables(spark, data_dir)
    return followups.assignment_balance(t.arm_assignments, t.funnel_events, t.experiment_catalog)


def sequential_lift_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and assignment day, a lift interval that stays valid under repeated looks."""
    return followups.sequential_lift_bound(_uf(spark, data_dir), _catalog(spark, data_dir))


def experiment_runtime_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, how many more assignment days the smaller arm needs at its observed pace."""
    return inference.experiment_runtime_estimate(_uf(spark, data_dir), _catalog(spark, data_dir))


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, required users per arm over a grid of minimum detectable effects."""
    return inference.power_curve(_counts(spark, data_dir), _catalog(spark, data_dir))


def detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the smallest lift the current sample can detect at the planned alpha and power."""
    return inference.detectable_effect(_counts(spark, data_dir), _catalog(spark, data_dir))


def revenue_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, a large-sample test of the revenue-per-user difference."""
    return inference.revenue_welch_test(_uf(spark, data_dir))


def weekly_cohort_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and weekly assignment cohort, the conversion lift, to see a novelty effect fade."""
    return inference.weekly_cohort_lift(_uf(spark, data_dir))


def novelty_decay_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, whether the weekly cohort lift trends down (slope, standard error, p-value)."""
    return inference.novelty_decay_test(_uf(spark, data_dir))


# --- before a launch -----------------------------------------------------

def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, arm and day since assignment, the share of shoppers who have bought by then."""
    return after_assignment.conversion_curve(_assigned(spark, data_dir), read_table(spark, data_dir, "funnel_events"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, arm and week since assignment, the share of shoppers who come back."""
    return after_assignment.weekly_retention(_assigned(spark, data_dir), read_table(spark, data_dir, "funnel_events"))


def exposed_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and funnel stage, the lift among shoppers who reached the stage after assignment."""
    return after_assignment.exposed_lift(_assigned(spark, data_dir), read_table(spark, data_dir, "funnel_events"))


def activity_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the conversion lift corrected for how active shoppers were before assignment."""
    earlier = after_assignment.earlier_events(_assigned(spark, data_dir), read_table(spark, data_dir, "funnel_events"))
    return after_assignment.activity_adjusted_lift(_uf(spark, data_dir), earlier)


def fixed_horizon_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the decision as known at its planned end, and whether later data overturned it."""
    t = load_raw_tables(spark, data_dir)
    return replay.fixed_horizon_decision(replay.known_outcomes(t.arm_assignments, t.shoppers, t.funnel_events),
                                         t.experiment_catalog)


def experiment_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two experiments that share shoppers, whether one's lift depends on the other's arm."""
    return safeguards.experiment_interaction(_uf(spark, data_dir))


def order_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, whether treatment changed average order value."""
    return safeguards.order_value_test(_uf(spark, data_dir))


def delivery_latency_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and day, whether one arm's events reach the collector later than the other's."""
    return safeguards.delivery_latency_guardrail(_uf(spark, data_dir), read_table(spark, data_dir, "funnel_events"))


def segment_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the device and channel segments with a lift after allowing for the number of tests."""
    return safeguards.segment_discoveries(segment_significance(spark, data_dir))


def experiment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, whether the recommendation survives the checks made before a launch; figures are stored."""
    return review.experiment_review(load_raw_tables(spark, data_dir), new_run_dir(spark, "experiment_review"))


# --- quality checks ------------------------------------------------------

def check_variant_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows whose variant is null or unplanned, or whose experiment is unknown."""
    return quality.check_variant_domain(read_table(spark, data_dir, "arm_assignments"), _catalog(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in the keyed tables, with copies and distinct versions."""
    return quality.check_primary_keys(load_raw_tables(spark, data_dir).as_dict())


def check_single_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers logged more than once in an experiment, and whether their arms conflict."""
    return quality.check_single_assignment(read_table(spark, data_dir, "arm_assignments"))


def check_both_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog experiment, whether both arms have analysed users, and the planned arms with none."""
    return quality.check_both_variants(_uf(spark, data_dir), _catalog(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The four data checks: violating rows stored per check, violations and pass/fail per scope.

    With `strict`, any failed check raises QualityGateFailed.
    """
    t = load_raw_tables(spark, data_dir)
    uf = model.user_funnel_of(t)
    return pipeline.run_quality_checks(t.as_dict(), uf, new_run_dir(spark, "quality_gate"), strict)


def time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct time texts that are unreadable or implausibly early; their rows are stored beside the clean ones."""
    bad = pipeline.split_by_times(load_raw_tables(spark, data_dir).as_dict(), new_run_dir(spark, "time_quarantine"))
    return quality.time_quarantine(bad)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of assignments, events and orders whose shopper is unknown or missing."""
    t = load_raw_tables(spark, data_dir)
    return quality.orphan_references(t.arm_assignments, t.shoppers, t.funnel_events, t.checkout_orders)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, events by lateness of their first receipt relative to their own time."""
    return arrivals.late_arrivals(read_table(spark, data_dir, "funnel_events"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, rows, first receipts, redeliveries and exact copies."""
    return arrivals.duplicate_deliveries(read_table(spark, data_dir, "funnel_events"))


# --- visits --------------------------------------------------------------

def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit: shopper, distinct events, stage flags and first and last event time."""
    return sessions.session_funnel(read_table(spark, data_dir, "funnel_events"))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict in-order visit funnel; the timed first receipts are stored once for the steps."""
    t = load_raw_tables(spark, data_dir)
    run = new_run_dir(spark, "ordered_session_funnel")
    timed = materialize(sessions.timed_first_receipts(t.funnel_events), os.path.join(run, "timed_events"))
    return sessions.ordered_session_funnel(model.user_funnel_of(t), timed,
                                           store=lambda df, name: materialize(df, os.path.join(run, name)))


def tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, arm, day and stage, how many visits logged a later stage but not this one."""
    return visit_paths.tracking_gaps(_uf(spark, data_dir), session_funnel(spark, data_dir))


def visit_next_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm, what shoppers do right after each kind of event in a visit."""
    return visit_paths.visit_next_steps(_uf(spark, data_dir), read_table(spark, data_dir, "funnel_events"))


def order_visit_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the buyer's last visit before it."""
    return visit_paths.order_visit_credit(read_table(spark, data_dir, "checkout_orders"), session_funnel(spark, data_dir))


def visit_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper behind every visit, also through ids that it shares with other visits."""
    return owners.visit_owner(read_table(spark, data_dir, "funnel_events"), read_table(spark, data_dir, "shoppers"))


# --- readouts ------------------------------------------------------------

def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the dashboard headline: users, both rates, relative lift, revenue impact, smaller arm."""
    return readouts.headline_kpis(_uf(spark, data_dir))


def funnel_stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, arm and stage: users reaching it and their share of the arm."""
    return readouts.funnel_stage_reach(metrics.funnel_summary(_uf(spark, data_dir)))


def funnel_step_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and funnel step, treatment minus control step-through rate in points."""
    return readouts.funnel_step_lift(metrics.funnel_summary(_uf(spark, data_dir)))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and assignment day, both arms' conversion percent side by side."""
    return readouts.daily_trend(metrics.daily_experiment_results(_uf(spark, data_dir)))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment summary with display text for readers."""
    return readouts.scorecard(metrics.experiment_summary(_uf(spark, data_dir)))


def largest_funnel_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm, the funnel step with the lowest step-through rate."""
    return readouts.largest_funnel_drop(metrics.funnel_summary(_uf(spark, data_dir)))


def effect_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the lift within each device, channel and day, and whether its sign matches overall."""
    uf = _uf(spark, data_dir)
    return readouts.effect_consistency(uf, inference.conversion_lift(inference.arm_counts(uf)))


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and device or channel segment, the z-test and interval of the lift (diagnostic)."""
    return readouts.segment_significance(_uf(spark, data_dir))


# --- diagnostics ---------------------------------------------------------

def pre_assignment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm, analysed shoppers with events or purchases before their assignment."""
    t = load_raw_tables(spark, data_dir)
    return diagnostics.pre_assignment_activity(model.user_funnel_of(t), t.funnel_events)


def purchase_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm, how often the purchase event and the order log disagree."""
    t = load_raw_tables(spark, data_dir)
    return diagnostics.purchase_order_reconciliation(model.user_funnel_of(t), model.user_revenue(t.checkout_orders))


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers assigned to two experiments, by the pair of arms they got."""
    return diagnostics.experiment_overlap(read_table(spark, data_dir, "arm_assignments"))


def top_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty shoppers with the most distinct events and their share, to spot monitors and bots."""
    return diagnostics.top_event_users(read_table(spark, data_dir, "funnel_events"))


def guardrail_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the refunded share of orders per arm and a test of the difference."""
    t = load_raw_tables(spark, data_dir)
    return inference.guardrail_refund_rate(model.user_funnel_of(t),
                                           diagnostics.orders_per_buyer(t.checkout_orders))


def time_to_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm, median and 90th percentile minutes from assignment to first purchase."""
    t = load_raw_tables(spark, data_dir)
    return diagnostics.time_to_purchase_quantiles(model.user_funnel_of(t), t.funnel_events)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active shoppers per experiment, arm and UTC event day."""
    t = load_raw_tables(spark, data_dir)
    return diagnostics.approx_daily_active_users(model.user_funnel_of(t), t.funnel_events)


def sketched_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog daily actives straight from raw events (relative error about 1%)."""
    t = load_raw_tables(spark, data_dir)
    return diagnostics.sketched_daily_active_users(model.user_funnel_of(t), t.funnel_events)


def revenue_winsorized_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm, revenue per user with each shopper capped at the 99th percentile."""
    return diagnostics.revenue_winsorized_per_user(_uf(spark, data_dir))


def bot_filtered_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision recomputed without shoppers whose traffic looks automated."""
    t = load_raw_tables(spark, data_dir)
    return diagnostics.bot_filtered_decision(t.arm_assignments, t.shoppers, t.funnel_events, t.checkout_orders,
                                             t.experiment_catalog)


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, a Poisson-bootstrap interval for the absolute conversion lift."""
    return resampling.bootstrap_lift_interval(_uf(spark, data_dir))


def revenue_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, a Poisson-bootstrap interval for the revenue-per-user difference."""
    return resampling.revenue_bootstrap_interval(_uf(spark, data_dir))


# --- stored and exported outputs ------------------------------------------
# These jobs write under a fresh folder of the session's store
# (liftlab.session.store_root) and return what they wrote. The last complete
# output takes the place of earlier ones: liftlab.session.published names it.

def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the five typed tables, registers the model views, reports counts."""
    folder = new_run_dir(spark, "warehouse")
    counts = pipeline.warehouse_load(spark, load_raw_tables(spark, data_dir), folder)
    publish(spark, "warehouse", folder)
    return counts


def conform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores cleaned tables, with unusable rows set aside, and reports what became of each table's rows."""
    folder = new_run_dir(spark, "conformed_tables")
    report = conform.conform_tables(load_raw_tables(spark, data_dir), folder)
    publish(spark, "conformed_tables", folder)
    return report


def nightly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision log of all nights in a data folder, taken into a fresh store at once."""
    raw = load_raw_tables(spark, data_dir)
    last = raw.funnel_events.agg(F.max(utc_date("received_at")).alias("night")).first().night
    return nightly.take_in(raw, new_run_dir(spark, "nightly_decisions"), after=None, through=last or dt.date.max)


def summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five summaries as headered CSV and reports the data lines written."""
    folder = new_run_dir(spark, "summaries")
    written = exports.export_summaries(spark, pipeline.summaries_of(_uf(spark, data_dir)), folder)
    publish(spark, "summaries", folder)
    return written


def decision_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one JSON decision document per experiment and returns the documents."""
    folder = new_run_dir(spark, "decisions")
    dec = experiment_decision(spark, data_dir)
    exports.write_decisions(dec, folder)
    publish(spark, "decisions", folder)
    return exports.decision_documents(dec)


def report_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON payload per experiment: the decision and the rows behind the dashboard.

    The outcome rows feed six branches, so they are stored once first.
    """
    uf = materialize(_uf(spark, data_dir), os.path.join(new_run_dir(spark, "report_payload"), "user_funnel"))
    dec = inference.decision(inference.arm_counts(uf), _catalog(spark, data_dir))
    return exports.report_payloads(dec, {
        "summary": metrics.experiment_summary(uf),
        "funnel": metrics.funnel_summary(uf),
        "devices": metrics.segment_results(uf),
        "channels": metrics.acquisition_results(uf),
        "daily": metrics.daily_experiment_results(uf),
    })


def experiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run to a decision per experiment, with stored checks, outcomes and exports."""
    root = new_run_dir(spark, "experiment_run")
    return pipeline.experiment_run(spark, load_raw_tables(spark, data_dir), root)


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-based control/treatment split of every shopper for a new experiment."""
    return assignment.assign_variants(read_table(spark, data_dir, "shoppers"))


# --- streaming -----------------------------------------------------------
# The raw event and order tables are consumed as streams of their files.

def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table's files in a data folder, consumed as a stream."""
    return table_stream(spark, table_path(data_dir, name), schemas.RAW_SCHEMAS[name])


def events_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams funnel events into a stored table of first receipts."""
    root = new_run_dir(spark, "events_stream_ingest")
    return ingest.ingest_to_end(_stream(spark, data_dir, "funnel_events"),
                                os.path.join(root, "events"), os.path.join(root, "_checkpoint"))


def streaming_user_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumes the event and order streams and returns the outcome table kept from them."""
    return outcomes.stream_outcomes(
        _stream(spark, data_dir, "funnel_events"), _stream(spark, data_dir, "checkout_orders"),
        read_table(spark, data_dir, "arm_assignments"), read_table(spark, data_dir, "shoppers"),
        new_run_dir(spark, "streaming_user_outcomes"))


def streaming_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel summary over the outcome table kept from the streams."""
    return outcomes.stream_funnel_summary(
        _stream(spark, data_dir, "funnel_events"), _stream(spark, data_dir, "checkout_orders"),
        read_table(spark, data_dir, "arm_assignments"), read_table(spark, data_dir, "shoppers"),
        new_run_dir(spark, "streaming_funnel_summary"))


def streaming_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly received rows and new events by name, from the event stream."""
    return stream_arrivals.stream_hourly_arrivals(_stream(spark, data_dir, "funnel_events"),
                                                  new_run_dir(spark, "streaming_hourly_arrivals"))


def streaming_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts by event time from the stream, each hour closed after a lateness allowance."""
    return stream_arrivals.stream_event_time_windows(_stream(spark, data_dir, "funnel_events"),
                                                     new_run_dir(spark, "streaming_event_time_windows"))
