"""Headered UTF-8 CSV: reading raw tables with fixed schemas, writing tables.

Reading never infers a schema. Each file's header must name exactly the
declared columns, in any order, and a row whose field count does not match
makes the read fail (mode FAILFAST) instead of returning rows. Quoted
fields may hold commas, quotes and line breaks (multiLine), so each file is
read by one task; a large table arrives as many files, which are read in
parallel. Array columns of the catalog travel as JSON text.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlab.sources import schemas

# Text form of timestamps in CSV files: ISO-8601 with microseconds and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Rows of one written file at most. A file is read by one task, so this bounds the task, not the table.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    # Values are kept exactly: Spark would otherwise trim white space on write.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_schema(schema: T.StructType) -> T.StructType:
    """The schema as stored in CSV: arrays become JSON text."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType)
        for f in schema.fields])


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Encodes array columns as JSON text so that the table fits CSV."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
                       else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a table as a folder of headered UTF-8 CSV files, replacing earlier contents.

    Nulls are written as empty fields; text holding commas, quotes or line
    breaks is quoted. A large table becomes many files of ROWS_PER_FILE rows.
    """
    (to_csv_columns(df).write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("emptyValue", '""').option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder of headered CSV files, by the column names of their first line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("at"))
    heads = lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files"))
    # One row per order of columns; the file names are also known to the driver from listing the folder.
    return {tuple(next(csv.reader([r.header.removeprefix("\ufeff")]))): sorted(r.files) for r in heads.collect()}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a folder of headered CSV files with a declared schema, failing on malformed files.

    Columns are bound by header name, so files may have them in different
    orders. Array fields of the schema are read as JSON text and decoded.
    """
    by_name, raw = {f.name: f for f in _text_schema(schema)}, None
    for header, files in files_by_header(spark, path).items():
        if sorted(header) != sorted(by_name):
            raise ValueError(f"{files[0]} has the columns {', '.join(header)} instead of {', '.join(by_name)}")
        part = (spark.read.schema(T.StructType([by_name[name] for name in header])).options(**_CSV_OPTIONS)
                .option("enforceSchema", "false").option("mode", "FAILFAST").option("multiLine", "true").csv(files)).select(*by_name)
        raw = part if raw is None else raw.unionByName(part)
    if raw is None:
        raise ValueError(f"{path} has no CSV file with a header")
    return raw.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name)
                        if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
                        for f in schema.fields])


def write_raw_tables_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each raw table to folder/<table> as CSV; returns the paths."""
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(folder, name)
        write_csv(df, paths[name])
    return paths


def read_raw_tables_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Reads the five raw tables from folder/<table> CSV folders with their declared schemas."""
    return {name: read_csv(spark, os.path.join(folder, name), schema)
            for name, schema in schemas.RAW_SCHEMAS.items()}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table name with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
