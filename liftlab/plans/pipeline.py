"""The end-to-end run: raw tables to stored outcomes, checks, exports and decisions.

Steps, each a Spark job over the whole input:

1. store the raw tables as typed Parquet tables (warehouse), replacing earlier ones;
2. run the four data checks and store their violation rows and the gate table;
   in strict mode a failed check stops the run;
3. store user_funnel once; every later output reads the stored rows, so the
   model is computed one time per run and its lineage is cut;
4. write one decision JSON document per experiment and the five summaries as
   headered CSV.

Outputs are deterministic functions of the input, so a rerun on the same
input gives the same files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftlab.operators import inference, metrics, model, quality
from liftlab.session import materialize, run_concurrently
from liftlab.sources import exports, warehouse
from liftlab.sources.schemas import TIME_TEXT_COLUMNS
from liftlab.sources.tables import RawTables


class QualityGateFailed(RuntimeError):
    """Raised in strict mode when a data check finds violations."""


@dataclass(frozen=True)
class RunLayout:
    """Folders of one run under a root folder."""

    root: str

    @property
    def warehouse(self) -> str:
        return os.path.join(self.root, "warehouse")

    @property
    def quality(self) -> str:
        return os.path.join(self.root, "quality")

    @property
    def user_funnel(self) -> str:
        return os.path.join(self.root, "model", "user_funnel")

    @property
    def decisions(self) -> str:
        return os.path.join(self.root, "decisions")

    @property
    def decision_table(self) -> str:
        return os.path.join(self.root, "model", "decision")

    @property
    def summaries(self) -> str:
        return os.path.join(self.root, "summaries")


SUMMARY_BUILDERS = {
    "funnel_summary": metrics.funnel_summary,
    "experiment_summary": metrics.experiment_summary,
    "segment_results": metrics.segment_results,
    "acquisition_results": metrics.acquisition_results,
    "daily_experiment_results": metrics.daily_experiment_results,
}


def summaries_of(uf: DataFrame) -> dict[str, DataFrame]:
    """The five exported summaries over outcome rows."""
    return {name: build(uf) for name, build in SUMMARY_BUILDERS.items()}


def store_bad_time_rows(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Stores the rows with unreadable or implausibly early times of each table, and returns them read back."""
    bad = {name: quality.rows_with_bad_times(name, tables[name]) for name, cols in TIME_TEXT_COLUMNS.items() if cols}
    return run_concurrently({name: (lambda n=name, d=df: materialize(d, os.path.join(folder, n)))
                             for name, df in bad.items()})


def split_by_times(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Stores each table's rows in two parts, bad_time=false and bad_time=true; returns the bad rows.

    Bad rows hold an unreadable or implausibly early time text. Each part is
    written on its own: one write into both folders would have every task sort
    all its rows.
    """
    def part(name: str, bad: bool) -> DataFrame:
        is_bad = quality.has_bad_time(name)
        return materialize(tables[name].where(is_bad if bad else ~is_bad), os.path.join(folder, name, f"bad_time={str(bad).lower()}"))

    names = [name for name, cols in TIME_TEXT_COLUMNS.items() if cols]
    parts = run_concurrently({(name, bad): (lambda n=name, b=bad: part(n, b)) for name in names for bad in (False, True)})
    return {name: parts[name, True] for name in names}


def load_warehouse(spark: SparkSession, raw: RawTables, folder: str) -> dict[str, DataFrame]:
    """Stores the typed tables, with the unreadable or implausible time texts beside them.

    Returns the stored tables in raw form (lineage cut). The quarantine table
    (folder/time_quarantine) lists each offending text with its row count;
    folder/quarantined_rows/<table> holds the whole rows.
    """
    warehouse.store_tables(raw.as_dict(), folder)
    stored = {name: warehouse.stored_as_raw(spark, folder, name) for name in raw.as_dict()}
    bad = store_bad_time_rows(stored, os.path.join(folder, "quarantined_rows"))
    quality.time_quarantine(bad).write.mode("overwrite").parquet(os.path.join(folder, "time_quarantine"))
    return stored


def register_model_views(uf: DataFrame) -> None:
    """Registers user_funnel and the five summaries as named temporary views."""
    uf.createOrReplaceTempView("user_funnel")
    for name, df in summaries_of(uf).items():
        df.createOrReplaceTempView(name)


def warehouse_load(spark: SparkSession, raw: RawTables, folder: str) -> DataFrame:
    """Stores typed tables, registers the model views, and reports rows and bad time texts."""
    stored = load_warehouse(spark, raw, folder)
    register_model_views(model.user_funnel(stored["arm_assignments"], stored["shoppers"],
                                           stored["funnel_events"], stored["checkout_orders"]))
    return warehouse.load_counts(stored)


def run_quality_checks(stored: dict[str, DataFrame], uf: DataFrame, folder: str,
                       strict: bool = False) -> DataFrame:
    """Stores each check's violating rows and the gate table; returns the gate read back."""
    spark = uf.sparkSession
    catalog = stored["experiment_catalog"]
    checks = {
        "variant_domain": quality.check_variant_domain(stored["arm_assignments"], catalog),
        "single_assignment": quality.check_single_assignment(stored["arm_assignments"]),
        "both_variants": quality.check_both_variants(uf, catalog).where("NOT passed"),
        "primary_keys": quality.check_primary_keys(stored),
    }
    run_concurrently({name: (lambda n=name, d=df: d.write.mode("overwrite").parquet(os.path.join(folder, n)))
                      for name, df in checks.items()})
    kept = {name: spark.read.parquet(os.path.join(folder, name)) for name in checks}
    gate = quality.quality_gate(kept["variant_domain"], kept["single_assignment"],
                                kept["both_variants"], kept["primary_keys"], catalog)
    gate.write.mode("overwrite").parquet(os.path.join(folder, "gate"))
    gate = spark.read.parquet(os.path.join(folder, "gate"))
    if strict:
        # At most one row per check and experiment or table.
        failed = gate.where("NOT passed").orderBy("check_name", "scope").collect()
        if failed:
            names = ", ".join(f"{r.check_name}:{r.scope}={r.violations}" for r in failed)
            raise QualityGateFailed(f"data checks failed: {names}")
    return gate


def experiment_run(spark: SparkSession, raw: RawTables, root: str, strict: bool = False) -> DataFrame:
    """The whole run; returns the decision record per experiment read from the stored outputs.

    After the outcome table is stored, the checks, the decisions and the CSV
    summaries are independent and run as concurrent jobs; in strict mode the
    checks run first, so a failed check stops the run before any export.
    """
    layout = RunLayout(root)
    stored = load_warehouse(spark, raw, layout.warehouse)
    uf = model.user_funnel(stored["arm_assignments"], stored["shoppers"],
                           stored["funnel_events"], stored["checkout_orders"])
    uf.write.mode("overwrite").parquet(layout.user_funnel)
    uf = spark.read.parquet(layout.user_funnel)

    def checks():
        return run_quality_checks(stored, uf, layout.quality, strict=strict)

    def decisions():
        decision = inference.decision(inference.arm_counts(uf), stored["experiment_catalog"])
        decision.write.mode("overwrite").parquet(layout.decision_table)
        exports.write_decisions(spark.read.parquet(layout.decision_table), layout.decisions)

    def summaries():
        exports.export_summaries(spark, summaries_of(uf), layout.summaries).collect()

    if strict:
        checks()
        run_concurrently({"decisions": decisions, "summaries": summaries})
    else:
        run_concurrently({"checks": checks, "decisions": decisions, "summaries": summaries})
    return spark.read.parquet(layout.decision_table).select(*inference.DECISION_COLUMNS)
