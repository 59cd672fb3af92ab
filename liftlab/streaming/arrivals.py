"""Collector monitoring from the event stream: hourly arrivals and event-time windows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.functions.times import parse_plausible_time, utc_hour
from liftlab.operators.versions import first_receipts
from liftlab.streaming.feeds import per_batch, read_store, run_to_end, write_batch

# Lateness allowed before an event-time hour is closed.
DEFAULT_LATENESS = "2 hours"


def hourly_arrivals_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Per batch: rows per arrival hour and name, and the batch's earliest receipt of each event.

    Hours that the stream has passed with this batch are reported at once.
    """
    rows = (batch.groupBy(utc_hour("received_at").alias("window_start"), "event_name")
            .agg(F.count(F.lit(1)).alias("rows")))
    write_batch(rows, os.path.join(root, "rows"), batch_id)
    first = first_receipts(batch.select("event_id", "received_at", "event_name"))
    write_batch(first, os.path.join(root, "first"), batch_id)
    report_passed_hours(spark, batch, batch_id, root)


def report_passed_hours(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Stores the counts of the hours that ended before the batch's last arrival, and not before those of earlier batches."""
    earlier = read_store(spark, os.path.join(root, "passed"), before_batch=batch_id)
    since = earlier.agg(F.max("hour")).first()[0] if earlier is not None else None
    now = batch.agg(F.max(utc_hour("received_at"))).first()[0]
    hour = max(h for h in (since, now) if h is not None) if since or now else None
    write_batch(spark.createDataFrame([(hour,)], "hour timestamp").coalesce(1), os.path.join(root, "passed"), batch_id)
    if hour is not None and (since is None or hour > since):
        counts = hourly_arrivals(spark, root).where(F.col("window_start") < F.lit(hour))
        write_batch(counts if since is None else counts.where(F.col("window_start") >= F.lit(since)),
                    os.path.join(root, "reports"), batch_id)


def reported_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts as reported when the stream passed each hour; rows that came later are not in them."""
    reports = read_store(spark, os.path.join(root, "reports"))
    return spark.createDataFrame([], HOURLY_SCHEMA) if reports is None else reports


HOURLY_SCHEMA = "window_start timestamp, event_name string, rows bigint, new_events bigint"


def hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows and new events by name over everything consumed so far (empty before any batch)."""
    if read_store(spark, os.path.join(root, "rows")) is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    rows = (read_store(spark, os.path.join(root, "rows"))
            .select("window_start", "event_name", "rows", F.lit(0).cast("long").alias("new_events")))
    # The earliest receipt over all batches, in whatever order they came.
    new = (first_receipts(read_store(spark, os.path.join(root, "first")))
           .select(utc_hour("received_at").alias("window_start"), "event_name",
                   F.lit(0).cast("long").alias("rows"), F.lit(1).cast("long").alias("new_events")))
    # A union and one aggregation (not a join), so a null event name stays its own group.
    return (rows.unionByName(new).groupBy("window_start", "event_name")
            .agg(F.sum("rows").cast("long").alias("rows"), F.sum("new_events").cast("long").alias("new_events")))


def stream_hourly_arrivals(events: DataFrame, root: str) -> DataFrame:
    spark = events.sparkSession
    q = (events.select("event_id", "received_at", "event_name").writeStream
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .foreachBatch(per_batch(lambda df, bid: hourly_arrivals_batch(spark, df, bid, root)))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return hourly_arrivals(spark, root)


def event_time_batch(batch: DataFrame, batch_id: int, root: str, lateness: str) -> None:
    """Per batch and event hour: rows that came within the allowance; and the latest arrival of the batch.

    The batch has each event's hour as window_start (null if it has no readable time) and its received_at.
    A redelivery within the allowance counts again.

    An event is too late when it was received after its hour's end plus the
    allowance. That depends on the event alone, never on the batch it is in.
    """
    timed = batch.where("window_start IS NOT NULL")
    in_time = F.col("received_at") <= F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    write_batch(timed.where(in_time).groupBy("window_start").agg(F.count(F.lit(1)).alias("events")),
                os.path.join(root, "hours"), batch_id)
    write_batch(batch.agg(F.max("received_at").alias("received_at")), os.path.join(root, "progress"), batch_id)


def closed_windows(spark: SparkSession, root: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Hourly event counts of all hours that no event can enter any more.

    An hour closes once the stream has received something after the hour's end
    plus the allowance. Arrival times close hours, as the collector sets them:
    an event dated far ahead changes no hour but its own, which stays open.
    """
    hours, progress = read_store(spark, os.path.join(root, "hours")), read_store(spark, os.path.join(root, "progress"))
    if hours is None or progress is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, events bigint")
    until = progress.agg(F.max("received_at")).first()[0]
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return (hours.groupBy("window_start").agg(F.sum("events").alias("events"))
            .select("window_start", end.alias("window_end"), "events")
            .where(F.col("window_end") + F.expr(f"INTERVAL {lateness}") < F.lit(until)))


def stream_event_time_windows(events: DataFrame, root: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Counts events by event hour to the end of the stream and returns the closed hours."""
    q = (events.select(utc_hour(parse_plausible_time("event_at")).alias("window_start"), "received_at").writeStream
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .foreachBatch(per_batch(lambda df, bid: event_time_batch(df, bid, root, lateness)))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return closed_windows(events.sparkSession, root, lateness)
