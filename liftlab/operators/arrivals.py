"""Collector diagnostics: late arrivals and redeliveries of behavioural events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.functions.times import MICROS_PER_HOUR, parse_plausible_time, utc_date
from liftlab.operators.versions import first_receipts
from liftlab.session import dealt_by

# Lateness buckets by lag between event time and first receipt.
LATENESS_UNKNOWN = "unknown"
LATENESS_CLOCK_AHEAD = "clock_ahead"
LATENESS_UNDER_1H = "under_1h"
LATENESS_1H_TO_24H = "1h_to_24h"
LATENESS_OVER_24H = "over_24h"


def late_arrivals(funnel_events: DataFrame) -> DataFrame:
    """Per UTC arrival day, events by lateness bucket, each event at its first receipt."""
    first = first_receipts(funnel_events.select("event_id", "received_at", "event_at"))
    event_ts = parse_plausible_time("event_at")
    lag = F.unix_micros("received_at") - F.unix_micros(event_ts)
    lateness = (F.when(event_ts.isNull(), F.lit(LATENESS_UNKNOWN))
                .when(lag < 0, F.lit(LATENESS_CLOCK_AHEAD))
                .when(lag < MICROS_PER_HOUR, F.lit(LATENESS_UNDER_1H))
                .when(lag < 24 * MICROS_PER_HOUR, F.lit(LATENESS_1H_TO_24H))
                .otherwise(F.lit(LATENESS_OVER_24H)))
    return (first.select(utc_date("received_at").alias("received_date"), lateness.alias("lateness"))
            .groupBy("received_date", "lateness").agg(F.count(F.lit(1)).alias("events")))


def duplicate_deliveries(funnel_events: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, first receipts, redeliveries and exact copies.

    Rows are dealt by event before they are compared, so no task holds all the
    different rows of an input split.
    """
    whole = (dealt_by(funnel_events, "event_id", "received_at")
             .groupBy(*funnel_events.columns).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(utc_date("received_at").alias("received_date"))
             .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("_distinct")))
    firsts = (dealt_by(funnel_events.select("event_id", "received_at"), "event_id").groupBy("event_id").agg(F.min("received_at").alias("received_at"))
              .groupBy(utc_date("received_at").alias("received_date"))
              .agg(F.count(F.lit(1)).alias("new_events")))
    df = whole.join(firsts, "received_date", "left")
    new = F.coalesce("new_events", F.lit(0)).cast("long")
    return df.select("received_date", "rows", new.alias("new_events"),
                     (F.col("rows") - new).alias("redeliveries"),
                     (F.col("rows") - F.col("_distinct")).alias("exact_copies"))
