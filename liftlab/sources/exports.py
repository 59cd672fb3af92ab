"""Exports of the summaries and decisions: headered CSV, JSON documents, payloads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.session import run_concurrently
from liftlab.sources.csv_io import read_csv, write_csv


def export_summaries(spark: SparkSession, summaries: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes each summary to folder/<name> as headered CSV and reports data lines written.

    The count is taken by reading each folder back with the summary's schema,
    so it is the number of rows that actually landed.
    """
    paths = {name: os.path.join(folder, name) for name in summaries}
    run_concurrently({name: (lambda n=name: write_csv(summaries[n], paths[n])) for name in summaries})
    counts = []
    for name, df in summaries.items():
        written = read_csv(spark, paths[name], df.schema)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("summary_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


SRM_FIELDS = (("srm_chi_square", "chi_square"), ("srm_p_value", "p_value"), ("srm_passed", "passed"))


def decision_struct(decision: DataFrame) -> Column:
    """The decision record as a struct, the sample-ratio result nested."""
    srm_cols = {src for src, _ in SRM_FIELDS}
    fields = [F.col(c) for c in decision.columns if c not in srm_cols]
    srm = F.struct(*[F.col(src).alias(dst) for src, dst in SRM_FIELDS]).alias("sample_ratio_mismatch")
    return F.struct(*fields, srm)


def decision_documents(decision: DataFrame) -> DataFrame:
    """One JSON document per experiment; nulls are written, never omitted."""
    doc = F.to_json(decision_struct(decision), {"ignoreNullFields": "false"})
    return decision.select("experiment_id", doc.alias("document"))


def write_decisions(decision: DataFrame, path: str) -> None:
    """Writes the decision records as JSON lines, one document each, replacing earlier files."""
    (decision.select(decision_struct(decision).alias("d")).select("d.*")
     .write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def rows_by_experiment(df: DataFrame, name: str) -> DataFrame:
    """Per experiment, the table's rows as a list of structs sorted by the leading key columns.

    The list holds one experiment's rows of a summary, bounded by its
    segments and days rather than by the number of shoppers.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy("experiment_id").agg(F.sort_array(F.collect_list(row)).alias(name))


def report_payloads(decision: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One JSON payload per experiment: decision under 'result' plus the dashboard's row lists."""
    df = decision.select("experiment_id", decision_struct(decision).alias("result"))
    for name, part in parts.items():
        df = df.join(rows_by_experiment(part, name), "experiment_id", "left")
    empty = {name: F.coalesce(F.col(name), F.array().cast(df.schema[name].dataType)) for name in parts}
    payload = F.struct(F.col("result"), *[empty[n].alias(n) for n in parts])
    return df.select("experiment_id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))
