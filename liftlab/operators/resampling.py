"""Bootstrap confidence intervals by the Poisson bootstrap over buckets of shoppers.

Shoppers are dealt at random (by a hash) to a fixed number of buckets per
experiment and arm, and only the buckets' sums are resampled: each bucket gets
an independent Poisson(1) weight in each replicate. As buckets are random, the
spread of the resampled means is that of resampling single shoppers, while the
resampling costs the same for a thousand shoppers and for a billion. Weights
are a pure function of (experiment, arm, bucket, replicate), so a recomputed
task after an executor loss draws the same weights. The interval is the
percentile interval over the replicates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.operators.inference import is_control, is_treatment, is_two_arm

# Number of bootstrap replicates and the two-sided confidence level.
DEFAULT_REPLICATES = 400
DEFAULT_CONFIDENCE = 0.95
DEFAULT_SEED = 20260301
# Buckets of shoppers per experiment and arm.
BUCKETS = 1024

_UNIT = float(1 << 53)


def poisson_one_thresholds(max_k: int = 16) -> list[float]:
    """Cumulative probabilities P(X <= k) of a Poisson(1) variable for k = 0..max_k."""
    out, term, acc = [], math.exp(-1.0), 0.0
    for k in range(max_k + 1):
        if k > 0:
            term /= k
        acc += term
        out.append(acc)
    return out


def poisson_weight(u: Column) -> Column:
    """Poisson(1) draw from a uniform u in [0, 1) by inverting the distribution function.

    A CASE chain stops at the first threshold above u, so most draws (0, 1 or
    2) take one to three comparisons.
    """
    thresholds = poisson_one_thresholds()
    w = F.when(u < F.lit(thresholds[0]), F.lit(0))
    for k, c in enumerate(thresholds[1:], start=1):
        w = w.when(u < F.lit(c), F.lit(k))
    return w.otherwise(F.lit(len(thresholds)))


def _uniform(*cols: Column) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def replicate_sums(uf: DataFrame, value: Column, replicates: int = DEFAULT_REPLICATES,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Per experiment, arm and replicate: weighted shoppers and weighted sum of `value`."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("experiment_id"), F.col("user_id")), F.lit(BUCKETS))
    # Exact decimal sums do not depend on the order of rows.
    sums = uf.where(is_two_arm()).groupBy("experiment_id", "variant", bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value.cast("decimal(18,2)")).cast("double").alias("_v"))
    rows = sums.withColumn("_h", F.xxhash64(F.lit(seed), "experiment_id", "variant", "_bucket"))
    rep = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    rep = rep.withColumn("_w", poisson_weight(_uniform(F.col("_h"), F.col("replicate"))))
    return rep.groupBy("experiment_id", "replicate").agg(
        F.sum(F.when(is_control(), F.col("_w") * F.col("_n"))).alias("wc"),
        F.sum(F.when(is_control(), F.col("_w") * F.col("_v"))).alias("sc"),
        F.sum(F.when(is_treatment(), F.col("_w") * F.col("_n"))).alias("wt"),
        F.sum(F.when(is_treatment(), F.col("_w") * F.col("_v"))).alias("st"))


def _interval(uf: DataFrame, value: Column, replicates: int, confidence: float, seed: int) -> DataFrame:
    reps = replicate_sums(uf, value, replicates, seed)
    diff = F.when((F.col("wc") > 0) & (F.col("wt") > 0), F.col("st") / F.col("wt") - F.col("sc") / F.col("wc"))
    lo, hi = (1.0 - confidence) / 2.0, 1.0 - (1.0 - confidence) / 2.0
    boot = (reps.select("experiment_id", diff.alias("d"))
            .groupBy("experiment_id")
            .agg(F.count("d").alias("replicates"),
                 F.percentile("d", F.array(F.lit(lo), F.lit(hi))).alias("_q"),
                 F.stddev_samp("d").alias("bootstrap_se")))
    v = value.cast("double")
    point = (uf.where(is_two_arm()).groupBy("experiment_id").agg(
        F.count_if(is_control()).alias("control_users"),
        F.count_if(is_treatment()).alias("treatment_users"),
        F.avg(F.when(is_control(), v)).alias("_mc"),
        F.avg(F.when(is_treatment(), v)).alias("_mt")))
    df = point.join(boot, "experiment_id", "left")
    return df.select(
        "experiment_id", "control_users", "treatment_users",
        (F.col("_mt") - F.col("_mc")).alias("observed_diff"),
        F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"),
        "bootstrap_se", F.coalesce("replicates", F.lit(0)).alias("replicates"),
        F.lit(confidence).alias("confidence"))


def bootstrap_lift_interval(uf: DataFrame, replicates: int = DEFAULT_REPLICATES,
                            confidence: float = DEFAULT_CONFIDENCE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Percentile bootstrap interval of the absolute conversion lift (treatment - control)."""
    return _interval(uf, F.col("purchased").cast("double"), replicates, confidence, seed)


def revenue_bootstrap_interval(uf: DataFrame, replicates: int = DEFAULT_REPLICATES,
                               confidence: float = DEFAULT_CONFIDENCE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Percentile bootstrap interval of the revenue-per-user difference (treatment - control)."""
    return _interval(uf, F.col("revenue").cast("double"), replicates, confidence, seed)
