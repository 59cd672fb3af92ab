"""Typed warehouse tables: raw tables stored as Parquet with UTC timestamps.

Each text time column becomes a UTC timestamp under its own name (null when
unreadable) and the original text is kept beside it as <column>_text, so
offending values stay auditable next to the clean ones. Stored tables keep
every input row, repeats included. Writing replaces a table's earlier
contents, so loading the same input twice leaves identical tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.times import is_unreadable, parse_time
from liftlab.session import run_concurrently
from liftlab.sources import schemas


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """A raw table with its time text columns converted to UTC timestamps."""
    cols = []
    for c in df.columns:
        if c in schemas.TIME_TEXT_COLUMNS[name]:
            cols += [parse_time(c).alias(c), F.col(c).alias(f"{c}_text")]
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def bad_time_rows(name: str, df: DataFrame):
    """Column counting rows whose time text is present but unreadable."""
    cond = None
    for c in schemas.TIME_TEXT_COLUMNS[name]:
        bad = is_unreadable(F.col(c))
        cond = bad if cond is None else (cond | bad)
    return F.count_if(cond) if cond is not None else F.lit(0).cast("long")


def store_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each typed table to folder/<table> as Parquet, replacing earlier contents.

    The tables are independent, so they are written as concurrent jobs.
    """
    paths = {name: os.path.join(folder, name) for name in tables}

    def writer(name: str):
        return lambda: typed_table(name, tables[name]).write.mode("overwrite").parquet(paths[name])

    run_concurrently({name: writer(name) for name in tables})
    return paths


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, name))


def stored_as_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table in its raw form (text times restored) for the raw-table operators."""
    df = read_stored(spark, folder, name)
    cols = []
    for c in schemas.RAW_SCHEMAS[name].fieldNames():
        if c in schemas.TIME_TEXT_COLUMNS[name]:
            cols.append(F.col(f"{c}_text").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and rows whose time text is present but unreadable."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), bad_time_rows(name, df).alias("bad_times"))
             .select(F.lit(name).alias("table_name"), "rows", F.col("bad_times").cast("long"))
             for name, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
