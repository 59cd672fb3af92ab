"""Loading the raw tables from a folder of Parquet files.

A data folder holds one Parquet file or folder per table, named
`<table>.parquet`. Each table is read with its declared schema, so a column
Spark would infer differently is still typed as the rest of the library
expects, and only the columns a plan uses are read from storage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftlab.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of an analysis run."""

    experiment_catalog: DataFrame
    shoppers: DataFrame
    arm_assignments: DataFrame
    funnel_events: DataFrame
    checkout_orders: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.RAW_SCHEMAS}


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """All five raw tables of a data folder, lazily."""
    return RawTables(**{name: read_table(spark, data_dir, name) for name in schemas.RAW_SCHEMAS})
