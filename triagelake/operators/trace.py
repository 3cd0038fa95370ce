"""Where every event ended: one row per event over all layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.operators.silver import KEY, LIVE_OPERATIONS
from triagelake.sources.messages import DELIVERY_KEY, envelope_columns


def _event_key() -> list:
    return [F.concat("client_id", F.lit("#"), "event_id").alias("id"), F.col("event_id")]


def event_trace(outcomes: DataFrame, stored_events: DataFrame, dead_letters: DataFrame, latest: DataFrame) -> DataFrame:
    """Follow every event from its deliveries to silver.

    ``stored_events`` and ``dead_letters`` are the tables before the run that
    gave ``outcomes``; ``latest`` is the newest change per key.  Each layer
    contributes rows with its own columns, which one aggregation by event
    brings together.
    """
    # A redelivery that has already come in is no longer awaited.
    arrived = outcomes.select("message_id", (F.col("attempt") - 1).alias("attempt")).withColumn("followed", F.lit(True))
    deliveries = outcomes.join(arrived, DELIVERY_KEY, "left").select(
        *_event_key(),
        F.lit(1).alias("delivery"),
        "received_at",
        (F.col("outcome") == "stored").alias("in_store"),
        (F.col("redeliver") & F.col("followed").isNull()).alias("awaited"),
    )
    letters = (
        dead_letters.select(*DELIVERY_KEY, *envelope_columns())
        .unionByName(outcomes.where("dead_letter_route is not null").select(*DELIVERY_KEY, "client_id", "event_id", "event_type"))
        .select(*_event_key(), *DELIVERY_KEY)
        .distinct()
        .select(*KEY, F.lit(1).alias("letter"))
    )
    layers = [
        deliveries,
        stored_events.select(*KEY, F.lit(True).alias("in_store")),
        letters,
        latest.select(*KEY, "changes", "event_name"),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers).groupBy(*KEY).agg(
        F.count("delivery").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.coalesce(F.max("in_store"), F.lit(False)).alias("in_store"),
        F.count("letter").alias("dead_letters"),
        F.coalesce(F.max("changes"), F.lit(0)).alias("changes"),
        F.max("event_name").alias("event_name"),
        F.max("awaited").alias("awaited"),
    )
    status = (
        F.when(F.col("event_name").isin(*LIVE_OPERATIONS), "live")
        .when(F.col("event_name") == "REMOVE", "deleted")
        .when(F.col("in_store"), "stored")
        .when(F.col("dead_letters") > 0, "dead_lettered")
        .when(F.col("awaited"), "pending")
        .otherwise("missing")
    )
    return events.withColumn("status", status).drop("event_name", "awaited")
