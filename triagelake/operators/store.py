"""Event store rows: the combined id, verbatim payload and creation time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.functions.text import rfc3339_text

STORE_COLUMNS = ["id", "client_id", "event_id", "event_type", "payload", "created_at"]


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def stored_event_row(outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Store rows for deliveries whose outcome is ``stored``.

    ``id`` is ``client_id#event_id`` (an empty tenant gives ``#<event_id>``);
    the payload is the body byte for byte; ``created_at`` is the processing
    time as UTC RFC 3339 text with trailing fraction zeros cut.
    """
    stored = outcomes.where(F.col("outcome") == "stored")
    return stored.select(
        F.concat(F.col("client_id"), F.lit("#"), F.col("event_id")).alias("id"),
        "client_id",
        "event_id",
        "event_type",
        F.col("body").alias("payload"),
        rfc3339_text(ts_literal(now)).alias("created_at"),
    )


def default_passthrough(outcomes: DataFrame) -> DataFrame:
    """Stored payloads are the received text: no schema default is ever filled in."""
    stored = outcomes.where(F.col("outcome") == "stored")
    keys = F.array_distinct(F.json_object_keys(F.col("body")))
    return stored.select(
        "message_id",
        "attempt",
        F.col("body").alias("payload"),
        F.coalesce(F.size(F.array_except(keys, keys)), F.lit(0)).cast("int").alias("added_fields"),
    )


def key_collision_audit(store_rows: DataFrame) -> DataFrame:
    """Combined ids carried by two or more distinct (client_id, event_id) pairs."""
    pairs = store_rows.select("id", F.concat_ws("|", "client_id", "event_id").alias("pair")).distinct()
    grouped = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("keys"), F.array_sort(F.collect_list("pair")).alias("pairs")
    )
    return grouped.where(F.col("keys") >= 2)
