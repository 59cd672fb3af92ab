"""Cleaning the raw tables into analysis-ready ones.

Ids and labels are repaired, each key keeps one row, and rows that no
experiment can use are set aside with the reason. One pass over a table marks
its usable and its quarantined rows; the keys are settled on the usable ones.
Stored under the run folder: `clean/<table>` and `quarantine/<table>`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import parse_time
from liftlab.operators.versions import earliest_rows
from liftlab.session import materialize, run_concurrently
from liftlab.sources.repairs import repaired_rows, repaired_text
from liftlab.sources.schemas import TIME_TEXT_COLUMNS
from liftlab.sources.tables import RawTables

# Key of each cleaned table.
KEYS = {"shoppers": ("user_id",), "arm_assignments": ("experiment_id", "user_id"),
        "funnel_events": ("event_id",), "checkout_orders": ("order_id",)}


def _first_in_line(table: str) -> list[Column]:
    """Order in which the rows of a key stand in line; the first is kept."""
    if table == "arm_assignments":
        return [F.col("assigned_at").isNull(), F.col("assigned_at")]
    return [F.col("received_at")] if table == "funnel_events" else [-F.unix_micros("updated_at")]


def marked_rows(table: str, raw: RawTables) -> DataFrame:
    """A table's rows repaired and with times in UTC, and the `reason` why a row can't be used (null: it can)."""
    rows = repaired_rows(getattr(raw, table))
    rows = rows.select(*[parse_time(c).alias(c) if c in TIME_TEXT_COLUMNS[table] else F.col(c) for c in rows.columns])
    reason = F.when(F.col("user_id").isNull(), "no_user_id")
    if table != "shoppers":
        known = raw.shoppers.select(repaired_text("user_id").alias("user_id")).where("user_id is not null").distinct()
        rows = rows.join(known.withColumn("known", F.lit(True)), "user_id", "left")
        reason = reason.when(F.col("known").isNull(), "unknown_shopper")
    if table == "arm_assignments":
        arms = raw.experiment_catalog.select("experiment_id", F.explode("arms").alias("arm")).select(
            "experiment_id", repaired_text("variant", F.col("arm")).alias("variant"), F.lit(True).alias("planned")).distinct()
        rows = rows.join(arms, ["experiment_id", "variant"], "left")
        reason = reason.when(F.col("planned").isNull(), "unplanned_arm")
    return rows.select(*getattr(raw, table).columns, "repaired", reason.alias("reason"))


def conform_table(table: str, raw: RawTables, folder: str) -> DataFrame:
    """Stores a table's clean and quarantined rows; returns its row counts (one row, not yet computed)."""
    spark = getattr(raw, table).sparkSession
    clean = os.path.join(folder, "clean", table)
    # Both kinds of rows go to the same files: a folder for each would have every task sort its rows.
    stored = materialize(marked_rows(table, raw), os.path.join(folder, "marked", table))
    usable = stored.where("reason is null").drop("reason", "repaired")
    # Rows that tie are told apart by their content, so a rerun keeps the same ones.
    rest = F.struct(*[c for c in usable.columns if c not in KEYS[table]])
    # Keys seldom repeat: dealt by key first, rows are sorted once, in small parts.
    earliest_rows(usable.repartition(*KEYS[table]), KEYS[table], [*_first_in_line(table), rest]).write.mode("overwrite").parquet(clean)
    stored.where("reason is not null").drop("repaired").write.mode("overwrite").parquet(
        os.path.join(folder, "quarantine", table))
    kept = spark.read.parquet(clean).agg(F.count("*")).scalar()
    return stored.agg(F.count("*").alias("rows"), F.count_if("repaired").alias("repaired"),
                      F.count("reason").alias("quarantined")).select(
        F.lit(table).alias("table_name"), "rows", "repaired", "quarantined",
        (F.col("rows") - F.col("quarantined") - kept).alias("duplicates"), kept.alias("kept"))


def conform_tables(raw: RawTables, folder: str) -> DataFrame:
    """Cleans the four tables as concurrent jobs and reports, per table, what became of its rows."""
    counts = run_concurrently({table: lambda t=table: conform_table(t, raw, folder) for table in KEYS})
    report = counts.pop("shoppers")
    for part in counts.values():
        report = report.unionByName(part)
    return report
