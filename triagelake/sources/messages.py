"""Queue messages: declared-schema reads, delivery de-duplication, envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.session import configure

ENVELOPE_KEYS = ("client_id", "event_id", "event_type")
DELIVERY_KEY = ["message_id", "attempt"]

# What message_scan returns, stated in SQL over the messages table.
MESSAGE_SCAN_SQL = """
SELECT message_id, attempt, received_at, body, list_sort(list_distinct(map_keys(attributes))) AS attribute_keys
FROM messages
"""

# What envelope_extract returns, stated in SQL over the messages table: one
# row per delivery (the earliest received, then smallest body, of its rows).
ENVELOPE_EXTRACT_SQL = """
SELECT message_id, attempt,
       coalesce(attributes['client_id'].string_value, '') AS client_id,
       coalesce(attributes['event_id'].string_value, '') AS event_id,
       coalesce(attributes['event_type'].string_value, '') AS event_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id, attempt ORDER BY received_at, body) AS rn
  FROM messages
)
WHERE rn = 1
"""


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a batch of queue messages with the declared message schema."""
    configure(spark)
    return spark.read.schema(schemas.MESSAGES).format(fmt).load(path)


def message_scan(messages: DataFrame) -> DataFrame:
    """Every message row as read, with its attribute names sorted by code point."""
    return messages.select(
        "message_id",
        "attempt",
        "received_at",
        "body",
        F.array_sort(F.array_distinct(F.map_keys("attributes"))).alias("attribute_keys"),
    )


def attribute_text(attributes: Column, key: str) -> Column:
    """The string value of one message attribute; '' when absent or not text."""
    return F.coalesce(F.try_element_at(attributes, F.lit(key)).getField("string_value"), F.lit(""))


def envelope_columns(attributes: str = "attributes") -> list[Column]:
    return [attribute_text(F.col(attributes), k).alias(k) for k in ENVELOPE_KEYS]


def envelope_extract(messages: DataFrame) -> DataFrame:
    """Tenant, event id and event type of each delivery, verbatim."""
    return distinct_deliveries(messages).select(*DELIVERY_KEY, *envelope_columns())


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per delivery ``(message_id, attempt)``; repeated rows count once.

    An aggregation rather than a window, so partial aggregation collapses
    repeats map-side and one hot message cannot pile up in a single task.
    Should two rows of one delivery differ, the earliest received (then the
    smallest body) is kept, so the result never depends on input order.
    """
    cols = [c for c in messages.columns if c not in DELIVERY_KEY]
    return messages.groupBy(*DELIVERY_KEY).agg(
        F.min_by(F.struct(*cols), F.struct("received_at", "body")).alias("__row")
    ).select(*DELIVERY_KEY, "__row.*")
