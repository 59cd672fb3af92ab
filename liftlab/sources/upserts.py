"""Upserting versioned records: the latest version per key wins.

Each batch is merged into the stored table as it arrives: the next version of
the table holds the latest row per key of the last version and the batch.
Because picking the latest row ignores repeats, the result does not depend on
batch boundaries, arrival order or re-application. Readers see a whole version
of the table at any time; earlier versions stay until the store's owner
removes them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.operators.versions import latest_rows


def _latest_version(spark: SparkSession, store: str) -> int | None:
    """Number of the last complete version, None before the first batch."""
    try:
        # A version's note is written after the version itself.
        return spark.read.schema("version int").parquet(os.path.join(store, "notes")).agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def current_table(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored table after the last merged batch, None before the first."""
    version = _latest_version(spark, store)
    return None if version is None else spark.read.parquet(os.path.join(store, f"version-{version}"))


def merge_batch(batch: DataFrame, store: str, keys: list[str], version_col: str) -> DataFrame:
    """Merges one batch of row versions into the stored table and returns the table read back."""
    spark = batch.sparkSession
    stored, version = current_table(spark, store), _latest_version(spark, store)
    rows = batch if stored is None else stored.unionByName(batch)
    number = 0 if version is None else version + 1
    latest_rows(rows, keys, version_col).write.mode("overwrite").parquet(os.path.join(store, f"version-{number}"))
    spark.createDataFrame([(number,)], "version int").coalesce(1).write.mode("append").parquet(os.path.join(store, "notes"))
    return current_table(spark, store)


def merge_batches(spark: SparkSession, batches: Iterable[DataFrame], store: str,
                  keys: list[str], version_col: str) -> DataFrame:
    """Merges each batch in turn and returns the stored table (there is at least one batch)."""
    for batch in batches:
        merge_batch(batch, store, keys, version_col)
    return current_table(spark, store)
