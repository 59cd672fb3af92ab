"""Streaming jobs: final results equal the batch definitions, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from liftlab.functions.times import parse_time
from liftlab.operators import metrics, model
from liftlab.operators.versions import first_receipts
from liftlab.sources import schemas
from liftlab.sources.tables import load_raw_tables
from liftlab.streaming import arrivals, ingest, outcomes
from liftlab.streaming.feeds import file_stream
from tests.compare import assert_same_rows, rows_of


def _split_into_files(df, folder: str, parts: int) -> list[str]:
    """Writes df as `parts` Parquet folders in arrival order; returns their paths."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "event_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"chunk-{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    """Moves the Parquet files of each chunk into the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(folder, os.path.basename(p) + "-" + f))


def test_ingest_survives_restart(spark, data_root, scratch_dir):
    events = load_raw_tables(spark, f"{data_root}/odd").funnel_events
    chunks = _split_into_files(events, os.path.join(scratch_dir, "chunks"), 4)
    source = os.path.join(scratch_dir, "source")
    store, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    _stage(chunks[:2], source)
    ingest.ingest_to_end(file_stream(spark, source, schemas.FUNNEL_EVENTS, max_files_per_trigger=1), store, ck)
    _stage(chunks[2:], source)
    got = ingest.ingest_to_end(file_stream(spark, source, schemas.FUNNEL_EVENTS, max_files_per_trigger=1), store, ck)
    want = first_receipts(events).withColumn("event_at_utc", parse_time("event_at")).select(*ingest.INGESTED_COLUMNS)
    assert_same_rows(rows_of(got), rows_of(want), "ingest")


def test_streamed_outcomes_equal_batch_model(spark, data_root, scratch_dir):
    t = load_raw_tables(spark, f"{data_root}/odd")
    ev_src, od_src = os.path.join(scratch_dir, "ev"), os.path.join(scratch_dir, "od")
    _stage(_split_into_files(t.funnel_events, os.path.join(scratch_dir, "evc"), 3), ev_src)
    od_chunks = []
    for i in range(2):
        p = os.path.join(scratch_dir, f"odc-{i}")
        t.checkout_orders.where(F.pmod(F.xxhash64("order_id", "updated_at"), F.lit(2)) == i).coalesce(1).write.parquet(p)
        od_chunks.append(p)
    _stage(od_chunks, od_src)
    root = os.path.join(scratch_dir, "state")
    ev = file_stream(spark, ev_src, schemas.FUNNEL_EVENTS, max_files_per_trigger=1)
    od = file_stream(spark, od_src, schemas.CHECKOUT_ORDERS, max_files_per_trigger=1)
    got = outcomes.stream_outcomes(ev, od, t.arm_assignments, t.shoppers, root)
    assert_same_rows(rows_of(got), rows_of(model.user_funnel_of(t)), "outcomes")
    again = outcomes.stream_funnel_summary(
        file_stream(spark, ev_src, schemas.FUNNEL_EVENTS), file_stream(spark, od_src, schemas.CHECKOUT_ORDERS),
        t.arm_assignments, t.shoppers, root)
    assert_same_rows(rows_of(again), rows_of(metrics.funnel_summary(model.user_funnel_of(t))), "summary")


def test_hourly_arrivals_match_batch_counts(spark, data_root, scratch_dir):
    events = load_raw_tables(spark, f"{data_root}/odd").funnel_events
    source = os.path.join(scratch_dir, "source")
    _stage(_split_into_files(events, os.path.join(scratch_dir, "chunks"), 3), source)
    got = arrivals.stream_hourly_arrivals(file_stream(spark, source, schemas.FUNNEL_EVENTS, max_files_per_trigger=1),
                                          os.path.join(scratch_dir, "root"))
    from liftlab.functions.times import utc_hour
    rows = events.groupBy(utc_hour("received_at").alias("window_start"), "event_name").agg(F.count(F.lit(1)).alias("rows"))
    new = (first_receipts(events).groupBy(utc_hour("received_at").alias("window_start"), "event_name")
           .agg(F.count(F.lit(1)).alias("new_events")))
    want = rows.join(new, rows["window_start"].eqNullSafe(new["window_start"])
                     & rows["event_name"].eqNullSafe(new["event_name"]), "left").select(
        rows["window_start"], rows["event_name"], "rows",
        F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events"))
    assert_same_rows(rows_of(got), rows_of(want), "hourly")
    assert any(r.event_name is None and r.new_events > 0 for r in rows_of(got) and got.collect())


# Made-up events: (id, event time, arrival). 4 comes back later, 6 is too late for its hour, 7 is dated far ahead.
MONITORED = [(1, "2026-03-01T10:05:00Z", "2026-03-01 10:06:00"), (2, "2026-03-01T10:50:00Z", "2026-03-01 12:59:00"),
             (3, "2026-03-01T11:10:00Z", "2026-03-01 11:11:00"), (4, "2026-03-01T11:20:00Z", "2026-03-01 11:30:00"),
             (4, "2026-03-01T11:20:00Z", "2026-03-01 13:30:00"), (6, "2026-03-01T10:10:00Z", "2026-03-01 13:01:00"),
             (7, "2031-01-01T00:00:00Z", "2026-03-01 10:07:00"), (8, "2026-03-01T14:30:00Z", "2026-03-01 14:31:00"),
             (9, "soon", "2026-03-01 14:00:00")]


@pytest.mark.parametrize("backwards", [False, True])
def test_arrival_monitors_do_not_depend_on_batches(spark, scratch_dir, backwards):
    source = os.path.join(scratch_dir, "source")
    for event_id, event_at, received_at in reversed(MONITORED) if backwards else MONITORED:
        (spark.createDataFrame([(event_id, None, "s", "view", event_at, None, None)], schemas.FUNNEL_EVENTS)
         .withColumn("received_at", F.lit(received_at).cast("timestamp")).coalesce(1).write.mode("append").parquet(source))

    def feed():
        return file_stream(spark, source, schemas.FUNNEL_EVENTS, max_files_per_trigger=3)

    windows = arrivals.stream_event_time_windows(feed(), os.path.join(scratch_dir, "w"))
    assert {(f"{r.window_start:%H}", f"{r.window_end:%H}", r.events) for r in windows.collect()} == {
        ("10", "11", 2), ("11", "12", 3)}
    hourly = arrivals.stream_hourly_arrivals(feed(), os.path.join(scratch_dir, "h"))
    assert {(f"{r.window_start:%H}", r.rows, r.new_events) for r in hourly.collect()} == {
        ("10", 2, 2), ("11", 2, 2), ("12", 1, 1), ("13", 2, 1), ("14", 2, 2)}


def test_hours_are_reported_while_the_stream_goes_on(spark, scratch_dir):
    def batch(*rows):
        return spark.createDataFrame([(i, "view", at) for i, at in rows], "event_id long, event_name string, received_at string").withColumn(
            "received_at", F.col("received_at").cast("timestamp"))

    def reported():
        return {(f"{r.window_start:%H}", r.rows, r.new_events) for r in arrivals.reported_hours(spark, scratch_dir).collect()}

    first = batch((1, "2026-03-01 10:05:00"), (2, "2026-03-01 10:50:00"))
    arrivals.hourly_arrivals_batch(spark, first, 0, scratch_dir)
    assert reported() == set()
    for _ in range(2):
        arrivals.hourly_arrivals_batch(spark, batch((2, "2026-03-01 11:01:00"), (3, "2026-03-01 11:02:00")), 1, scratch_dir)
        assert reported() == {("10", 2, 2)}
    arrivals.hourly_arrivals_batch(spark, batch((4, "2026-03-01 14:00:00")), 2, scratch_dir)
    assert reported() == {("10", 2, 2), ("11", 2, 1)}


def test_replayed_refresh_changes_nothing(spark, data_root, scratch_dir):
    t = load_raw_tables(spark, f"{data_root}/odd")
    store = outcomes.OutcomeStore(os.path.join(scratch_dir, "state"))
    from liftlab.streaming.feeds import write_batch
    flags = model.event_flags(t.funnel_events.select("user_id", "event_name"))
    write_batch(flags, store.flags, 0)
    write_batch(t.checkout_orders.select("order_id", "user_id", "revenue", "updated_at"), store.orders, 0)
    touched = flags.select("user_id")
    outcomes.refresh_touched(spark, store, t.arm_assignments, t.shoppers, touched, "events-0000000000")
    once = rows_of(outcomes.current_funnel_summary(spark, store))
    outcomes.refresh_touched(spark, store, t.arm_assignments, t.shoppers, touched, "events-0000000000")
    assert_same_rows(rows_of(outcomes.current_funnel_summary(spark, store)), once, "replay")
    assert_same_rows(once, rows_of(metrics.funnel_summary(model.user_funnel_of(t))), "summary")
    outcomes.refresh_touched(spark, store, t.arm_assignments, t.shoppers, touched.limit(40), "orders-0000000000")
    assert_same_rows(rows_of(outcomes.current_funnel_summary(spark, store)), once, "second refresh")


def test_orders_before_any_event_give_no_rows(spark, data_root, scratch_dir):
    t = load_raw_tables(spark, f"{data_root}/odd")
    store = outcomes.OutcomeStore(os.path.join(scratch_dir, "state"))
    from liftlab.streaming.feeds import write_batch
    write_batch(t.checkout_orders.select("order_id", "user_id", "revenue", "updated_at"), store.orders, 0)
    outcomes.refresh_touched(spark, store, t.arm_assignments, t.shoppers,
                             t.checkout_orders.select("user_id"), "orders-0000000000")
    assert outcomes.current_outcomes(spark, store).count() == 0
    assert outcomes.current_funnel_summary(spark, store).count() == 0


def test_empty_stores_read_as_empty_tables(spark, scratch_dir):
    store = outcomes.OutcomeStore(os.path.join(scratch_dir, "nothing"))
    assert outcomes.current_outcomes(spark, store).columns == list(model.USER_FUNNEL_COLUMNS)
    assert outcomes.current_funnel_summary(spark, store).count() == 0
    assert arrivals.hourly_arrivals(spark, os.path.join(scratch_dir, "none")).count() == 0
    assert ingest.ingested_events(spark, os.path.join(scratch_dir, "none")).columns == list(ingest.INGESTED_COLUMNS)
