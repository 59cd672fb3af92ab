"""Small hand-built inputs for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.sources import schemas


def outcome_rows(spark: SparkSession, arms: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """user_funnel-like rows expanded from counts: {experiment: {variant: (purchasers, users)}}."""
    spec = [(e, v, x, n) for e, per in arms.items() for v, (x, n) in per.items()]
    base = spark.createDataFrame(spec, "experiment_id string, variant string, x long, n long")
    rows = base.where(F.col("n") > 0).select(
        "experiment_id", "variant", "x", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    return rows.select(
        "experiment_id",
        F.concat_ws("-", "experiment_id", "variant", F.col("i").cast("string")).alias("user_id"),
        "variant", (F.col("i") <= F.col("x")).cast("int").alias("purchased"),
        F.lit(0).cast(schemas.MONEY).alias("revenue"))


def catalog(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Catalog rows: (experiment_id, arms, shares, mde, alpha, power)."""
    start = dt.datetime(2026, 1, 1)
    full = [(e, e, arms, shares, mde, alpha, power, start, None, "running", "team")
            for e, arms, shares, mde, alpha, power in rows]
    return spark.createDataFrame(full, schemas.EXPERIMENT_CATALOG)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name])
