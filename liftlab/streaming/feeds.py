"""Stream sources and the batch-folder store used by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Files that one micro-batch of a table reads at most.
TABLE_FILES_PER_TRIGGER = 256


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream of a Parquet table that is one file or a folder of files."""
    # A path with a pattern in it may match a single file, where a plain path must be a folder.
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, TABLE_FILES_PER_TRIGGER)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving in `folder`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def batch_folder(store: str, batch_id: int) -> str:
    return os.path.join(store, f"batch={batch_id:010d}")


def write_batch(df: DataFrame, store: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Writes one micro-batch's rows; a replay of the batch rewrites the same folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(store, batch_id))


def read_store(spark: SparkSession, store: str, before_batch: int | None = None) -> DataFrame | None:
    """All stored batches (optionally only those before a batch id); None when empty."""
    try:
        df = spark.read.parquet(store)
    except AnalysisException:
        return None
    if before_batch is not None:
        df = df.where(F.col("batch") < F.lit(before_batch))
    return df.drop("batch")


def per_batch(handler):
    """Wraps a foreachBatch handler so the micro-batch is computed once.

    The batch is persisted while the handler runs its several actions on it
    and released afterwards; a lost executor recomputes it from the source.
    Every action reads all that is persisted, so the stream should carry only
    the columns that its handler uses. A handler with a single action on the
    batch releases it before that action.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def run_to_end(query) -> None:
    """Waits for an availableNow query and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
