"""Reproducible hash-based arm assignment for a new experiment.

bucket = first 8 hex digits of md5(experiment_id + ':' + user_id) read as an
unsigned 32-bit integer; control when bucket < share * 2^32. The arm depends
only on the two ids: no shuffle beyond de-duplicating shoppers, and the
result is the same under any row order, repetition or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_EXPERIMENT = "chk_progress_bar_v3"
DEFAULT_CONTROL_SHARE = 0.5


def hash_bucket(experiment_id: str, user_id) -> F.Column:
    key = F.concat(F.lit(experiment_id + ":"), user_id)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def assign_variants(shoppers: DataFrame, experiment_id: str = DEFAULT_EXPERIMENT,
                    control_share: float = DEFAULT_CONTROL_SHARE) -> DataFrame:
    """One row per distinct user_id with its bucket and arm."""
    users = shoppers.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    bucket = hash_bucket(experiment_id, F.col("user_id"))
    threshold = control_share * float(1 << 32)
    return users.select(
        F.lit(experiment_id).alias("experiment_id"), "user_id", bucket.alias("bucket"),
    ).withColumn("variant", F.when(F.col("bucket") < F.lit(threshold), F.lit("control"))
                 .otherwise(F.lit("treatment")))
