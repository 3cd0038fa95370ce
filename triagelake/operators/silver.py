"""Silver: the latest live state per key, with its time columns.

The newest change per ``(id, event_id)`` wins: greatest change time, then
REMOVE over MODIFY over INSERT over a null operation, then the greater payload
text.  Change time decides, not arrival, so an old INSERT landing after its
REMOVE never revives the key.  Deletes are dropped only after the winner is
chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions import json as jf
from triagelake.operators.changes import operation_rank
from triagelake.operators.store import ts_literal
from triagelake.session import checkpoint_dir

KEY = ["id", "event_id"]
STATE_COLUMNS = ["id", "event_id", "event_name", "event_timestamp", "client_id", "payload", "event_type"]
SILVER_COLUMNS = [
    "id",
    "client_id",
    "event_id",
    "payload",
    "event_type",
    "event_name",
    "event_timestamp",
    "event_date",
    "processed_at",
    "year",
    "month",
    "day",
]
PARTITIONS = ["year", "month", "day"]
LIVE_OPERATIONS = ("INSERT", "MODIFY")


def order_key(row: str | None = None) -> Column:
    """What makes one change of a key later than another."""
    field = (lambda name: F.col(f"{row}.{name}")) if row else F.col
    return F.struct(
        field("event_timestamp").alias("at"), operation_rank(field("event_name")).alias("op"), field("payload").alias("payload")
    )


def latest_state(flat: DataFrame, *more: str) -> DataFrame:
    """Newest change per key, deletes included, with the columns ``more`` and the key's change count.

    An aggregation (``max``) instead of a ranking window: partial aggregation
    reduces each key map-side before the shuffle.  The fields that decide come
    first in the compared struct, so that each payload is carried once.
    """
    rest = ["event_name", "client_id", "event_type", *more]
    agg = flat.groupBy(*KEY).agg(
        F.max(F.struct(order_key().alias("order"), *rest)).alias("w"), F.count(F.lit(1)).alias("changes")
    )
    return agg.select(
        *KEY, "w.event_name", F.col("w.order.at").alias("event_timestamp"), "w.client_id", F.col("w.order.payload").alias("payload"),
        "w.event_type", *(f"w.{c}" for c in more), "changes",
    )


def drop_deletes(state: DataFrame) -> DataFrame:
    """Keys whose latest change is INSERT or MODIFY."""
    return state.where(F.col("event_name").isin(*LIVE_OPERATIONS)).select(*STATE_COLUMNS)


def silver_as_of(flat: DataFrame, as_of_ms: int) -> DataFrame:
    """Live state as it stood at ``as_of_ms``, from the full change history."""
    return drop_deletes(latest_state(flat.where(F.col("event_timestamp") <= F.lit(as_of_ms))))


def silver_time_columns(live: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """``event_date`` (change time cut to whole seconds, UTC), its year/month/day, and
    one ``processed_at`` for the run."""
    event_date = F.timestamp_seconds(F.floor(F.col("event_timestamp") / 1000))
    return (
        live.withColumn("event_date", event_date)
        .withColumn("processed_at", ts_literal(processed_at))
        .withColumn("year", F.year("event_date"))
        .withColumn("month", F.month("event_date"))
        .withColumn("day", F.dayofmonth("event_date"))
    )


def silver_rows(flat: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """The silver table's rows from flattened change records."""
    return silver_time_columns(drop_deletes(latest_state(flat)), processed_at).select(*SILVER_COLUMNS)


def ranked_changes(flat: DataFrame, *left: str) -> DataFrame:
    """Each key's distinct changes with their ``rank``, newest first, and what the one before had in the columns ``left``.

    The columns of the change before are named ``earlier_...``; they are null for a key's first change.
    A key's changes are ranked day by day, then only one row for each day is put in order.  So a
    key with very many changes is spread over as many tasks as it has days.
    """
    day = F.coalesce(F.floor(F.col("event_timestamp") / 86_400_000), F.lit(-(2**62))).alias("change_day")
    distinct = flat.dropDuplicates(KEY + ["record"]).select("*", day)
    whole = Window.partitionBy(*KEY, "change_day")
    newest_first = whole.orderBy(
        F.col("event_timestamp").desc_nulls_last(),
        operation_rank(F.col("event_name")).desc(),
        F.col("payload").desc_nulls_last(),
        F.col("record").asc(),
    )
    in_day = distinct.select(
        "*",
        F.row_number().over(newest_first).alias("at"),
        F.count(F.lit(1)).over(whole).alias("changes"),
        *[F.lead(c).over(newest_first).alias(f"earlier_{c}") for c in left],
    )
    checkpoint_dir(in_day.sparkSession)
    in_day = in_day.checkpoint()
    days = Window.partitionBy(*KEY).orderBy(F.col("change_day").desc())
    starts = in_day.where("at = 1").select(
        *[F.col(c).alias(f"day_{c}") for c in (*KEY, "change_day")],
        F.coalesce(F.sum("changes").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("newer"),
        *[F.lead(c).over(days).alias(f"day_{c}") for c in left],
    )
    same_day = F.lit(True)
    for c in (*KEY, "change_day"):
        same_day = same_day & F.col(c).eqNullSafe(F.col(f"day_{c}"))
    earlier = {
        f"earlier_{c}": F.when(F.col("at") < F.col("changes"), F.col(f"earlier_{c}")).otherwise(F.col(f"day_{c}")) for c in left
    }
    ranked = in_day.join(starts, same_day).withColumns({"rank": (F.col("newer") + F.col("at")).cast("int"), **earlier})
    return ranked.select(*flat.columns, "rank", *earlier)


def key_change_history(flat: DataFrame) -> DataFrame:
    """Each key's distinct changes, newest first; rank 1 is the latest-state winner."""
    changes = flat.select(*KEY, "event_name", "event_timestamp", "payload", "record")
    return ranked_changes(changes).select(*KEY, "rank", "event_name", "event_timestamp", "payload")


def _image_digest(record: Column, image: str) -> Column:
    """Equal for images with the same fields and values in any order; null where there is no row."""
    value = F.try_variant_get(F.try_parse_json(record), f"$.dynamodb.{image}", "variant")
    return F.when(jf.value_kind(value) != "null", F.sha2(F.to_json(value), 256))


def change_gap_audit(flat: DataFrame) -> DataFrame:
    """Changes that found another row than their key's previous change left, which shows that the feed lost some.

    ``finding`` is ``unknown_row`` for a row found where none was left, ``forgotten_row`` for
    none found where one was left, and ``different_row`` where both exist and differ.
    """
    changes = flat.select(
        *KEY, "event_name", "event_timestamp", "payload", "record",
        _image_digest(F.col("record"), "OldImage").alias("found"),
        _image_digest(F.col("record"), "NewImage").alias("row"),
    )
    found, left = F.col("found"), F.col("earlier_row")
    finding = (
        F.when(found.isNotNull() & left.isNull(), F.lit("unknown_row"))
        .when(found.isNull() & left.isNotNull(), F.lit("forgotten_row"))
        .when(found != left, F.lit("different_row"))
    )
    audited = ranked_changes(changes, "row").withColumn("finding", finding)
    return audited.where(F.col("finding").isNotNull()).select(*KEY, "rank", "event_name", "event_timestamp", "finding")


def silver_store_reconcile(stored_events: DataFrame, live: DataFrame) -> DataFrame:
    """Key-by-key comparison of the event store with silver."""
    s = stored_events.select(*KEY, F.col("payload").alias("s_payload")).dropDuplicates(KEY)
    v = live.select(*KEY, F.col("payload").alias("v_payload"), F.lit(True).alias("in_v"))
    s = s.withColumn("in_s", F.lit(True))
    j = s.join(v, KEY, "full_outer")
    in_store = F.coalesce(F.col("in_s"), F.lit(False))
    in_silver = F.coalesce(F.col("in_v"), F.lit(False))
    status = (
        F.when(in_store & in_silver & F.col("s_payload").eqNullSafe(F.col("v_payload")), F.lit("match"))
        .when(in_store & in_silver, F.lit("payload_differs"))
        .when(in_store, F.lit("store_only"))
        .otherwise(F.lit("silver_only"))
    )
    return j.select(*KEY, in_store.alias("in_store"), in_silver.alias("in_silver"), status.alias("status"))


def silver_daily_tenant_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*PARTITIONS, "client_id", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_timestamp").alias("last_change_ms")
    )
