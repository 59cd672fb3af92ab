"""Finding the shopper behind a visit, also where its own events name none.

A visit's events may carry the id of a known shopper, a guest id that no
profile has, or nothing. Visits that share a guest id belong to one person,
so a visit without a known shopper gets the one that its linked visits name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlab.operators.components import components
from liftlab.session import materialize, new_run_dir
from liftlab.sources.repairs import repaired_text


def visit_owner(funnel_events: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per visit: its shopper, and whether its events name it ('direct') or visits linked by guest ids do ('linked').

    Without a shopper, the basis is 'several' if the visit's own events name
    more than one, and 'unknown' if the linked visits name none or more than
    one. So a shared id never gives a visit to either of two known shoppers.
    """
    folder = new_run_dir(funnel_events.sparkSession, "visit_owner")
    known = shoppers.select(repaired_text("user_id").alias("id")).where("id is not null").distinct().withColumn("known", F.lit(True))
    named = funnel_events.select("session_id", repaired_text("user_id").alias("id")).distinct()
    named = materialize(named.join(known, "id", "left"), os.path.join(folder, "named"))

    own = F.when(F.col("known"), F.col("id"))
    visits = named.groupBy("session_id").agg(F.min(own).alias("first"), F.max(own).alias("last"))
    guests = named.where("id is not null and known is null").select("id", "session_id")
    heads = guests.groupBy("id").agg(F.min("session_id").alias("head"), F.max("session_id").alias("other")).where("head < other")
    # Every visit of a guest id is tied to the first one, so an id with many visits makes no pairs.
    links = guests.join(heads, "id").select(F.col("session_id").alias("a"), F.col("head").alias("b"))
    groups = components(links).withColumnRenamed("node", "session_id")
    owners = groups.join(visits, "session_id").groupBy("component").agg(
        F.min("first").alias("group_first"), F.max("last").alias("group_last"))

    def only(first: str, last: str) -> Column:
        return F.when(F.col(first) == F.col(last), F.col(first))

    unnamed = F.col("first").isNull()
    linked = only("group_first", "group_last")
    basis = (F.when(only("first", "last").isNotNull(), "direct").when(~unnamed, "several")
             .when(linked.isNotNull(), "linked").otherwise("unknown"))
    return visits.join(groups, "session_id", "left").join(owners, "component", "left").select(
        "session_id", F.when(unnamed, linked).otherwise(only("first", "last")).alias("user_id"), basis.alias("basis"))
