"""Event ingest: first receipts of each event_id, typed, appended to a stored table.

Each micro-batch keeps the earliest receipt of every event_id in the batch,
drops ids already stored by earlier batches (however late the redelivery),
parses event_at to UTC and appends the rest as the batch's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlab.functions.times import parse_time
from liftlab.operators.versions import first_receipts
from liftlab.sources import schemas
from liftlab.streaming.feeds import per_batch, read_store, run_to_end, write_batch

INGESTED_COLUMNS = ("event_id", "user_id", "session_id", "event_name", "event_at", "event_at_utc",
                    "received_at", "user_agent")

# Stored receipts are partitioned by event_id // ID_RANGE_WIDTH. Ids are given
# at first receipt, so a batch's ids fall in few ranges and the probe for
# earlier receipts reads only the stored partitions of those ranges.
ID_RANGE_WIDTH = 1_000_000


def with_id_range(df: DataFrame) -> DataFrame:
    return df.withColumn("id_range", F.floor(F.col("event_id") / F.lit(ID_RANGE_WIDTH)).cast("long"))


def drop_seen(spark: SparkSession, rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """rows without the event_ids stored by earlier batches.

    The store is read on its event_id column only, and only in the id ranges
    that the batch touches: their join lets Spark prune the others at run time.
    """
    seen = read_store(spark, store, before_batch=batch_id)
    if seen is None:
        return rows
    ranges = with_id_range(rows.select("event_id")).select("id_range").distinct()
    touched = seen.select("id_range", "event_id").join(ranges, "id_range", "left_semi")
    return rows.join(touched.select("event_id"), "event_id", "left_anti")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    first = drop_seen(spark, first_receipts(batch), store, batch_id)
    out = first.withColumn("event_at_utc", parse_time("event_at")).select(*INGESTED_COLUMNS)
    write_batch(with_id_range(out), store, batch_id, partition_by=("id_range",))


def start_ingest(events: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Starts the ingest query from a stream of raw funnel events."""
    spark = events.sparkSession
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(per_batch(lambda df, bid: ingest_batch(spark, df, bid, store))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_events(spark: SparkSession, store: str) -> DataFrame:
    """The stored event table (one row per event_id; empty before any batch)."""
    df = read_store(spark, store)
    if df is None:
        schema = T.StructType([*schemas.FUNNEL_EVENTS.fields, T.StructField("event_at_utc", T.TimestampType())])
        return spark.createDataFrame([], schema).select(*INGESTED_COLUMNS)
    return df.select(*INGESTED_COLUMNS)


def ingest_to_end(events: DataFrame, store: str, checkpoint: str) -> DataFrame:
    run_to_end(start_ingest(events, store, checkpoint))
    return ingested_events(events.sparkSession, store)


