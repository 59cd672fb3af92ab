"""The join of busy keys equals the plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from liftlab.operators.joins import join_busy
from tests.compare import assert_same_rows, rows_of


def test_equals_plain_join(spark):
    # Made-up rows: key 'hot' holds most of the events.
    events = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"), F.col("id").alias("v"))
    rows = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), ("zz", 5)], "key string, w int")
    assert_same_rows(rows_of(join_busy(events, rows, "key").select("key", "v", "w")),
                     rows_of(events.join(rows, "key").select("key", "v", "w")))
