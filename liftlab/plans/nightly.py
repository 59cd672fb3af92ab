"""The nightly run: takes in new rows, brings the stored outcomes up to date, and logs every decision of the night.

A night is a UTC date. All that arrived before its end is known that night:
events by received_at, profiles by updated_at, assignments by assigned_at. The
store holds, per shopper, the earliest arrival of each kind; these are rows of
the same form as the raw tables, so the outcome rules apply to them unchanged.
A run reads the new rows, and of the store only what belongs to the shoppers
they name. It adds up who entered the analysis or was first known to have
bought on which night, and earlier nights never change.

Every table of the store can take the same rows twice, so a run may be
repeated, and several nights may be taken in at once or one by one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlab.functions.times import parse_time, utc_date
from liftlab.operators.inference import decision, is_control, is_treatment
from liftlab.operators.replay import REPLAYED, known_outcomes
from liftlab.session import materialize
from liftlab.sources.tables import RawTables

COUNTS = ("control_users", "control_conversions", "treatment_users", "treatment_conversions")


def _within(date: Column, after: dt.date | None, through: dt.date) -> Column:
    inside = date <= F.lit(through)
    return inside if after is None else inside & (date > F.lit(after))


def new_rows(raw: RawTables, after: dt.date | None, through: dt.date) -> dict[str, DataFrame]:
    """What arrived on the nights after `after` up to `through`, reduced to the earliest arrival per shopper and kind."""
    purchase = F.when(F.col("event_name") == "purchase", F.col("event_name")).alias("event_name")
    return {
        "arm_assignments": raw.arm_assignments.where(_within(utc_date(parse_time("assigned_at")), after, through)).distinct(),
        "shoppers": raw.shoppers.where(_within(utc_date("updated_at"), after, through))
        .groupBy("user_id").agg(F.min("updated_at").alias("updated_at")),
        "funnel_events": raw.funnel_events.where("user_id is not null").where(_within(utc_date("received_at"), after, through))
        .groupBy("user_id", purchase).agg(F.min("received_at").alias("received_at")),
    }


def entries(outcomes: DataFrame) -> DataFrame:
    """Per experiment and night, the shoppers that enter each arm that night, and those first known to have bought."""
    steps = F.array(F.struct(utc_date("known_at").alias("night"), F.lit(1).alias("users"), F.lit(0).alias("buyers")),
                    F.struct(utc_date("purchase_known_at").alias("night"), F.lit(0).alias("users"), F.lit(1).alias("buyers")))
    rows = outcomes.select("experiment_id", "variant", F.inline(steps)).where("night is not null")
    own = ((is_control(), "users"), (is_control(), "buyers"), (is_treatment(), "users"), (is_treatment(), "buyers"))
    return rows.groupBy("experiment_id", "night").agg(
        *[F.coalesce(F.sum(F.when(arm, F.col(kind))), F.lit(0)).alias(name) for name, (arm, kind) in zip(COUNTS, own)])


def decisions_by_night(entered: DataFrame, nights: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every experiment's decision on every night since its first analysed shopper.

    `entered` is `entries`, `nights` the dates with events; both have few rows, one per night and experiment at most.
    """
    run_dates = nights.select(F.col("night").alias("run_date")).distinct()
    counts = (entered.join(run_dates, F.col("night") <= F.col("run_date"))
              .groupBy("experiment_id", "run_date").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    before = F.lag("recommendation").over(Window.partitionBy("experiment_id").orderBy("run_date"))
    return decision(counts, catalog, carry=["run_date"]).select(
        "run_date", "experiment_id", *REPLAYED, F.coalesce(F.col("recommendation") != before, F.lit(False)).alias("changed"))


def _stored(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows below a folder, none if it has no files yet."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def take_in(raw: RawTables, store: str, after: dt.date | None, through: dt.date) -> DataFrame:
    """Takes the nights after `after` (None: from the start) up to `through` into the store; returns the whole log.

    Nights must be taken in without gaps, earliest first. `raw` may hold more
    rows; only those of the given nights are used.
    """
    spark = raw.funnel_events.sparkSession
    batch = f"{after or 'start'}-{through}"
    new = {name: materialize(rows, os.path.join(store, "arrivals", name, batch))
           for name, rows in new_rows(raw, after, through).items()}
    touched = new["shoppers"].select("user_id").unionByName(new["arm_assignments"].select("user_id")).unionByName(
        new["funnel_events"].select("user_id")).distinct()
    state = {name: _stored(spark, os.path.join(store, "arrivals", name), rows.schema).join(touched, "user_id", "left_semi")
             for name, rows in new.items()}
    outcomes = materialize(known_outcomes(**state), os.path.join(store, "outcomes", batch))

    def keep(df: DataFrame, by: str, table: str) -> DataFrame:
        """Replaces the stored rows of the given nights, and returns those of all nights."""
        folder = os.path.join(store, table)
        df.where(_within(F.col(by), after, through)).withColumn("part", F.col(by)).coalesce(1).write.partitionBy("part").option(
            "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)
        return _stored(spark, folder, df.schema)

    entered = keep(entries(outcomes), "night", "entries")
    received = raw.funnel_events.select(utc_date("received_at").alias("night")).where(_within(F.col("night"), after, through))
    nights = keep(received.distinct(), "night", "nights")
    return keep(decisions_by_night(entered, nights, raw.experiment_catalog), "run_date", "log")


def current_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """The stored outcome rows as known after the last night (at least one night must have been taken in)."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(store, "outcomes"))
    return rows.groupBy("experiment_id", "user_id").agg(
        F.min_by("variant", "known_at").alias("variant"), F.max("purchased").alias("purchased"),
        F.min("known_at").alias("known_at"), F.min("purchase_known_at").alias("purchase_known_at"))
