"""Data-quality checks. Each returns a DataFrame of violations or counts.

Checks are lazy like every other operator; a gate that must stop a run is an
explicit action on the violation tables (see liftlab.plans.pipeline).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import parse_plausible_time, parse_time
from liftlab.operators.inference import is_control, is_treatment
from liftlab.sources.schemas import TABLE_KEYS, TIME_TEXT_COLUMNS


def check_variant_domain(arm_assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assignment rows whose variant is null, unplanned, or whose experiment is unknown.

    Every offending input row is returned, exact repeats included.
    """
    plans = catalog.select("experiment_id", F.col("arms").alias("_arms"), F.lit(True).alias("_known"))
    df = arm_assignments.join(plans, "experiment_id", "left")
    reason = (F.when(F.col("variant").isNull(), F.lit("null_variant"))
              .when(F.col("_known").isNull(), F.lit("unknown_experiment"))
              .when(~F.coalesce(F.array_contains("_arms", F.col("variant")), F.lit(False)),
                    F.lit("unplanned_variant")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("user_id", "experiment_id", "variant", "assigned_at", "reason"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring in more than one row: copies and distinct whole rows.

    Keys are counted first, on the key column alone; whole rows are read and
    compared only for the keys that repeat.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")))
    return (rows.groupBy(F.col(key).cast("string").alias("key_value"), "copies")
            .agg(F.countDistinct(F.struct(*df.columns)).alias("versions"))
            .select(F.lit(table_name).alias("table_name"), "key_value", "copies", "versions"))


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate key values of the keyed tables (catalog, shoppers, events, orders)."""
    parts = [duplicate_keys(tables[name], key, name) for name, key in TABLE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_single_assignment(arm_assignments: DataFrame) -> DataFrame:
    """Shoppers logged more than once in the same experiment, and whether the arms conflict."""
    return (arm_assignments.groupBy("experiment_id", "user_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("variant").alias("variants"))
            .where(F.col("rows") > 1)
            .select("experiment_id", "user_id", "rows", "variants",
                    (F.col("variants") > 1).alias("conflicting")))


def check_both_variants(uf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog experiment: control and treatment users, planned arms with no users."""
    present = (uf.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("experiment_id")
               .agg(F.sum(F.when(is_control(), F.col("_n"))).alias("control_users"),
                    F.sum(F.when(is_treatment(), F.col("_n"))).alias("treatment_users"),
                    F.collect_list("variant").alias("_present")))
    df = catalog.select("experiment_id", "arms").join(present, "experiment_id", "left")
    present_arms = F.coalesce(F.col("_present"), F.array().cast("array<string>"))
    cu = F.coalesce("control_users", F.lit(0)).cast("long")
    tu = F.coalesce("treatment_users", F.lit(0)).cast("long")
    return df.select(
        "experiment_id", cu.alias("control_users"), tu.alias("treatment_users"),
        F.filter("arms", lambda a: ~F.array_contains(present_arms, a)).alias("missing_arms"),
        ((cu > 0) & (tu > 0)).alias("passed"),
    )


def has_bad_time(name: str) -> Column:
    """Whether a row of a raw table holds an unreadable or implausibly early time text."""
    bad = F.lit(False)
    for col in TIME_TEXT_COLUMNS[name]:
        bad = bad | (F.col(col).isNotNull() & parse_plausible_time(F.col(col)).isNull())
    return bad


def rows_with_bad_times(name: str, df: DataFrame) -> DataFrame:
    """Whole rows of a raw table that hold an unreadable or implausibly early time text."""
    return df.where(has_bad_time(name))


def time_quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct time texts that are unreadable or before 2000, per table and column, with row counts."""
    parts = []
    for name, cols in TIME_TEXT_COLUMNS.items():
        for col in cols:
            raw = F.col(col)
            ts = parse_time(raw)
            reason = (F.when(ts.isNull(), F.lit("unreadable"))
                      .when(parse_plausible_time(raw).isNull(), F.lit("too_early")))
            parts.append(
                tables[name].where(raw.isNotNull())
                .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                        raw.alias("raw_value"), reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("table_name", "column_name", "raw_value", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def orphan_references(arm_assignments: DataFrame, shoppers: DataFrame,
                      funnel_events: DataFrame, checkout_orders: DataFrame) -> DataFrame:
    """Rows of assignments, events and orders whose shopper is missing or null.

    Each table is first counted per user_id, so a shopper with a huge number
    of rows is one row by the time it meets the shopper keys.
    """
    known = shoppers.select("user_id").distinct().withColumn("_known", F.lit(True))
    parts = []
    for name, df in (("arm_assignments", arm_assignments), ("funnel_events", funnel_events),
                     ("checkout_orders", checkout_orders)):
        per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        j = per_user.join(known, "user_id", "left")
        orphan = F.col("user_id").isNotNull() & F.col("_known").isNull()
        parts.append(j.agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("user_id").isNull(), F.col("_n"))).alias("null_user_rows"),
            F.sum(F.when(orphan, F.col("_n"))).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_users"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("rows", "null_user_rows", "orphan_rows", "orphan_users")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_CHECKS = ("variant_domain", "single_assignment", "both_arms", "primary_key")


def quality_gate(variant_domain: DataFrame, single_assignment: DataFrame,
                 both_variants: DataFrame, primary_keys: DataFrame,
                 catalog: DataFrame) -> DataFrame:
    """Violations and pass/fail per check and scope (experiment, or table for keys)."""
    experiments = catalog.select(F.col("experiment_id").alias("scope"))

    def per_experiment(check: str, violations: DataFrame) -> DataFrame:
        counts = violations.groupBy(F.col("experiment_id").alias("scope")).agg(
            F.count(F.lit(1)).alias("violations"))
        # Outer join: catalog experiments without violations get 0, and
        # experiments seen only in the violations keep their row.
        return (experiments.join(counts, "scope", "full")
                .select(F.lit(check).alias("check_name"), "scope",
                        F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))

    both = per_experiment("both_arms", both_variants.where(~F.col("passed")))
    spark = catalog.sparkSession
    tables = spark.createDataFrame([(t,) for t in TABLE_KEYS], "scope string")
    key_counts = primary_keys.groupBy(F.col("table_name").alias("scope")).agg(
        F.count(F.lit(1)).alias("violations"))
    keys = (tables.join(key_counts, "scope", "left")
            .select(F.lit("primary_key").alias("check_name"), "scope",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
    out = (per_experiment("variant_domain", variant_domain)
           .unionByName(per_experiment("single_assignment", single_assignment))
           .unionByName(both).unionByName(keys))
    return out.withColumn("passed", F.col("violations") == 0)

