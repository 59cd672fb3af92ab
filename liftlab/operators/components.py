"""Connected components of a graph held in a DataFrame.

Each round hangs every node's neighbours onto the smallest node known nearby
(first the larger neighbours, then the smaller ones), so a component becomes a
star within a few rounds, whatever its shape. Rounds are stored, which cuts
the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.session import materialize, new_run_dir

# The number of rounds grows with the logarithm of the largest component.
MOST_ROUNDS = 60


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges that tie each node's larger (or smaller) neighbours, and the node itself, to their minimum."""
    if larger:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("least"))
    tied = both.join(least, both["a"] == least["node"])
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns `node` and `component` (its smallest node) from edges (a, b); only nodes with an edge appear."""
    folder = new_run_dir(edges.sparkSession, "components")
    now = materialize(edges.where("a != b").select("a", "b").distinct(), os.path.join(folder, "0"))
    before = None
    for turn in range(1, MOST_ROUNDS + 1):
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        now = materialize(_hung(_hung(now, larger=True), larger=False), os.path.join(folder, str(turn)))
    raise RuntimeError(f"components are not complete after {MOST_ROUNDS} rounds")
