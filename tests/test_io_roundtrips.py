"""Sources and sinks round-trip through fresh folders; reruns give the same output."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from liftlab.operators import inference, model, quality
from liftlab.operators.versions import latest_rows
from liftlab.plans import jobs, pipeline
from liftlab.session import published
from liftlab.sources import csv_io, exports, schemas, upserts
from liftlab.sources.tables import load_raw_tables
from tests.compare import assert_same_rows, rows_of


def _blank_to_null(df):
    return df.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields])


def test_csv_round_trip(spark, data_root, scratch_dir):
    raw = load_raw_tables(spark, f"{data_root}/odd").as_dict()
    csv_io.write_raw_tables_csv(raw, scratch_dir)
    back = csv_io.read_raw_tables_csv(spark, scratch_dir)
    for name, df in raw.items():
        assert back[name].schema == schemas.RAW_SCHEMAS[name]
        assert_same_rows(rows_of(back[name]), rows_of(_blank_to_null(df)), name)


def test_csv_keeps_long_and_non_ascii_text(spark, scratch_dir):
    # Made-up event rows with a long, quoted, multi-line, non-ASCII user agent.
    agent = 'Mozilla/5.0 "ünïcødé", 日本語\nline two ' + "x" * 1500
    rows = [(1, "U1", "S1", "purchase", "2026-03-01T10:00:00Z", None, agent)]
    df = spark.createDataFrame(rows, schemas.FUNNEL_EVENTS)
    csv_io.write_csv(df, os.path.join(scratch_dir, "funnel_events"))
    back = csv_io.read_csv(spark, os.path.join(scratch_dir, "funnel_events"), schemas.FUNNEL_EVENTS).collect()
    assert back[0].user_agent == agent


def test_csv_of_one_partition_is_written_as_files_of_bounded_length(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 3)
    df = spark.range(10).select(F.col("id").alias("event_id")).coalesce(1)
    csv_io.write_csv(df, scratch_dir)
    assert len(glob.glob(os.path.join(scratch_dir, "*.csv"))) == 4
    assert_same_rows(rows_of(csv_io.read_csv(spark, scratch_dir, df.schema)), rows_of(df), "ids")


def test_csv_columns_are_bound_by_name(spark, scratch_dir):
    files = {"a.csv": "user_id,experiment_id,variant,assigned_at\nU1,e1,control,2026-03-01T00:00:00Z\n",
             "b.csv": 'assigned_at,variant,"user_id",experiment_id\n,treatment,U2,e1\n'}
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(content)
    back = csv_io.read_csv(spark, scratch_dir, schemas.ARM_ASSIGNMENTS)
    assert back.schema == schemas.ARM_ASSIGNMENTS
    assert_same_rows(rows_of(back), [("U1", "e1", "control", "2026-03-01T00:00:00Z"), ("U2", "e1", "treatment", None)])


@pytest.mark.parametrize("header", ["user_id,experiment_id,variant", "user_id,experiment_id,variant,assigned_at,extra",
                                    "user_id,experiment_id,variant,variant"])
def test_csv_with_missing_extra_or_repeated_columns_fails(spark, scratch_dir, header):
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join("x" for _ in header.split(",")) + "\n")
    with pytest.raises(ValueError):
        csv_io.read_csv(spark, scratch_dir, schemas.ARM_ASSIGNMENTS)


def test_csv_malformed_file_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "arm_assignments")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("user_id,experiment_id,variant,assigned_at\nU1,e1,control,2026-03-01T00:00:00Z,extra\n")
    with pytest.raises(Exception):
        csv_io.read_csv(spark, folder, schemas.ARM_ASSIGNMENTS).collect()
    bad_header = os.path.join(scratch_dir, "bad_header")
    os.makedirs(bad_header)
    with open(os.path.join(bad_header, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("user,experiment,arm,at\nU1,e1,control,2026-03-01T00:00:00Z\n")
    with pytest.raises(Exception):
        csv_io.read_csv(spark, bad_header, schemas.ARM_ASSIGNMENTS).collect()


def test_warehouse_load_is_idempotent(spark, data_root, scratch_dir):
    raw = load_raw_tables(spark, f"{data_root}/odd")
    first = pipeline.warehouse_load(spark, raw, scratch_dir).collect()
    stored = rows_of(spark.read.parquet(os.path.join(scratch_dir, "funnel_events")))
    second = pipeline.warehouse_load(spark, raw, scratch_dir).collect()
    assert sorted(first) == sorted(second)
    assert_same_rows(rows_of(spark.read.parquet(os.path.join(scratch_dir, "funnel_events"))), stored, "stored")
    counts = {r.table_name: r for r in first}
    assert counts["funnel_events"].rows == raw.funnel_events.count()
    assert counts["experiment_catalog"].bad_times == 0
    assert spark.table("user_funnel").count() == model.user_funnel_of(raw).count()


def test_summary_export_round_trip(spark, data_root, scratch_dir):
    uf = model.user_funnel_of(load_raw_tables(spark, f"{data_root}/odd"))
    summaries = pipeline.summaries_of(uf)
    counts = {r.summary_name: r.rows for r in exports.export_summaries(spark, summaries, scratch_dir).collect()}
    for name, df in summaries.items():
        back = csv_io.read_csv(spark, os.path.join(scratch_dir, name), df.schema)
        assert counts[name] == df.count()
        assert_same_rows(rows_of(back), rows_of(df), name)


def test_decision_documents_parse_back(spark, data_root):
    t = load_raw_tables(spark, f"{data_root}/sf0.001")
    dec = inference.decision(inference.arm_counts(model.user_funnel_of(t)), t.experiment_catalog)
    rows = {r.experiment_id: r.asDict() for r in dec.collect()}
    for r in exports.decision_documents(dec).collect():
        doc = json.loads(r.document)
        want = rows[r.experiment_id]
        assert doc["sample_ratio_mismatch"] == {"chi_square": want["srm_chi_square"], "p_value": want["srm_p_value"],
                                                "passed": want["srm_passed"]}
        for k, v in want.items():
            if not k.startswith("srm_"):
                assert doc[k] == v


def test_experiment_run_rerun_is_identical(spark, data_root, scratch_dir):
    raw = load_raw_tables(spark, f"{data_root}/sf0.001")
    a = rows_of(pipeline.experiment_run(spark, raw, scratch_dir))
    docs_a = sorted(open(p).read() for p in glob.glob(os.path.join(scratch_dir, "decisions", "*.json")))
    b = rows_of(pipeline.experiment_run(spark, raw, scratch_dir))
    docs_b = sorted(open(p).read() for p in glob.glob(os.path.join(scratch_dir, "decisions", "*.json")))
    assert_same_rows(a, b, "rerun")
    assert docs_a == docs_b
    gate = spark.read.parquet(os.path.join(scratch_dir, "quality", "gate"))
    assert gate.where("check_name = 'primary_key'").count() == 4
    with pytest.raises(pipeline.QualityGateFailed):
        pipeline.experiment_run(spark, raw, scratch_dir, strict=True)


@pytest.mark.parametrize("table,key", [("shoppers", "user_id"), ("checkout_orders", "order_id")])
def test_upserts_ignore_batching_order_and_replays(spark, data_root, scratch_dir, table, key):
    df = load_raw_tables(spark, f"{data_root}/odd").as_dict()[table]
    expected = rows_of(latest_rows(df, [key], "updated_at"))
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3))
    batches = [df.where(h == i) for i in range(3)]
    forward = upserts.merge_batches(spark, batches, os.path.join(scratch_dir, "a"), [key], "updated_at")
    backward = upserts.merge_batches(spark, batches[::-1] + [batches[0]], os.path.join(scratch_dir, "b"),
                                     [key], "updated_at")
    assert_same_rows(rows_of(forward), expected, "forward")
    assert_same_rows(rows_of(backward), expected, "backward")


def test_upserted_table_is_current_after_every_batch(spark, scratch_dir):
    # Made-up orders: (id, status, version).
    batches = [[("a", "paid", 1), ("b", "paid", 1)], [("a", "refunded", 3), ("c", "paid", 1)], [("a", "paid", 2)]]
    want = [{"a": "paid", "b": "paid"}, {"a": "refunded", "b": "paid", "c": "paid"}, {"a": "refunded", "b": "paid", "c": "paid"}]
    for rows, table in zip(batches, want):
        batch = spark.createDataFrame(rows, "order_id string, status string, updated_at int")
        for _ in range(2):
            upserts.merge_batch(batch, scratch_dir, ["order_id"], "updated_at")
            assert {r.order_id: r.status for r in upserts.current_table(spark, scratch_dir).collect()} == table


def test_storing_rows_with_bad_times_sorts_nothing(spark, data_root, scratch_dir, monkeypatch):
    """A write into a folder per value has every task sort its rows, with all of them in memory."""
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    raw = load_raw_tables(spark, f"{data_root}/odd").as_dict()
    assert pipeline.split_by_times(raw, scratch_dir)["funnel_events"].count() > 0


def test_rows_with_bad_times_lie_beside_the_clean_ones(spark, data_root, scratch_dir):
    raw = load_raw_tables(spark, f"{data_root}/odd").as_dict()
    bad = pipeline.split_by_times(raw, scratch_dir)
    assert set(bad) == {"shoppers", "arm_assignments", "funnel_events", "checkout_orders"}
    for name, rows in bad.items():
        stored = spark.read.schema(f"{raw[name].schema.toDDL()}, bad_time boolean").parquet(os.path.join(scratch_dir, name))
        assert_same_rows(rows_of(stored.drop("bad_time")), rows_of(raw[name]), name)
        assert rows.count() == stored.where("bad_time").count() == quality.rows_with_bad_times(name, raw[name]).count()
    assert bad["funnel_events"].count() > 0


def test_report_payload_lists_are_the_summaries_in_key_order(spark, data_root):
    from liftlab.operators import metrics
    from liftlab.plans import jobs
    d = f"{data_root}/odd"
    payloads = {r.experiment_id: json.loads(r.payload) for r in jobs.report_payload(spark, d).collect()}
    uf = jobs.user_funnel(spark, d)
    sources = {"summary": (metrics.experiment_summary(uf), 2), "funnel": (metrics.funnel_summary(uf), 2),
               "devices": (metrics.segment_results(uf), 3), "channels": (metrics.acquisition_results(uf), 3),
               "daily": (metrics.daily_experiment_results(uf), 3)}
    for key, (df, nkeys) in sources.items():
        by_exp: dict = {}
        for r in df.collect():
            row = {k: (str(v) if k == "experiment_date" and v is not None else
                       float(v) if hasattr(v, "as_tuple") else v) for k, v in r.asDict().items()}
            by_exp.setdefault(r.experiment_id, []).append(row)
        for exp, payload in payloads.items():
            got = payload[key]
            want = sorted(by_exp.get(exp, []), key=lambda x: tuple((x[c] is not None, x[c]) for c in list(x)[:nkeys]))
            assert [{k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
                     for k, v in g.items()} for g in got] == \
                   [{k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
                     for k, v in w.items()} for w in want], (exp, key)
    assert all(set(p) == {"result", *sources} for p in payloads.values())


def test_quality_gate_job_stores_violations(spark, data_root):
    from liftlab.plans import jobs
    gate = jobs.quality_gate(spark, f"{data_root}/odd")
    rows = gate.collect()
    assert {r.check_name for r in rows} == {"variant_domain", "single_assignment", "both_arms", "primary_key"}
    folder = os.path.dirname(gate.inputFiles()[0].replace("file:", "")).rsplit("/gate", 1)[0]
    for check in ("variant_domain", "single_assignment", "both_variants", "primary_keys"):
        assert os.path.isdir(os.path.join(folder, check))


def test_warehouse_keeps_quarantine_beside_tables(spark, data_root, scratch_dir):
    from liftlab.operators import quality
    raw = load_raw_tables(spark, f"{data_root}/odd")
    pipeline.load_warehouse(spark, raw, scratch_dir)
    stored = spark.read.parquet(os.path.join(scratch_dir, "time_quarantine"))
    assert_same_rows(rows_of(stored), rows_of(quality.time_quarantine(raw.as_dict())), "quarantine")


def test_a_new_output_takes_the_place_of_the_earlier_one(spark, data_root):
    data = f"{data_root}/odd"
    folders = []
    for _ in range(2):
        counts = {r.table_name: r.rows for r in jobs.warehouse_load(spark, data).collect()}
        folders.append(published(spark, "warehouse"))
    assert folders[0] != folders[1]
    assert spark.read.parquet(os.path.join(folders[1], "shoppers")).count() == counts["shoppers"]
