"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so a malformed or
missing file cannot change column types between runs.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ATTRIBUTE_VALUE = StructType(
    [
        StructField("data_type", StringType()),
        StructField("string_value", StringType()),
        StructField("binary_value", BinaryType()),
        StructField("string_list_values", ArrayType(StringType())),
        StructField("binary_list_values", ArrayType(BinaryType())),
    ]
)

ATTRIBUTES = MapType(StringType(), ATTRIBUTE_VALUE)

MESSAGES = StructType(
    [
        StructField("message_id", StringType()),
        StructField("body", StringType()),
        StructField("attributes", ATTRIBUTES),
        StructField("received_at", TimestampType()),
        StructField("attempt", IntegerType()),
    ]
)

CONTRACTS = StructType(
    [StructField("event_type", StringType()), StructField("schema", StringType())]
)

CONTRACT_UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("uploaded_at", TimestampType()),
        StructField("document", StringType()),
    ]
)

STORED_EVENTS = StructType(
    [
        StructField(name, StringType())
        for name in ("id", "client_id", "event_id", "event_type", "payload", "created_at")
    ]
)

STORE_FAULTS = StructType(
    [
        StructField("message_id", StringType()),
        StructField("attempt", IntegerType()),
        StructField("error_code", StringType()),
        StructField("error_message", StringType()),
        StructField("observed_at", TimestampType()),
    ]
)

DEAD_LETTERS = StructType(
    MESSAGES.fields
    + [
        StructField("reason", StringType()),
        StructField("route", StringType()),
        StructField("dead_lettered_at", TimestampType()),
    ]
)

RAW_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

DELIVERY_SPANS = StructType(
    [
        StructField("message_id", StringType()),
        StructField("attempt", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
    ]
)

SILVER = StructType(
    [
        StructField("id", StringType()),
        StructField("client_id", StringType()),
        StructField("event_id", StringType()),
        StructField("payload", StringType()),
        StructField("event_type", StringType()),
        StructField("event_name", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_date", TimestampType()),
        StructField("processed_at", TimestampType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

TABLES = {
    "messages": MESSAGES,
    "contracts": CONTRACTS,
    "contract_uploads": CONTRACT_UPLOADS,
    "stored_events": STORED_EVENTS,
    "store_faults": STORE_FAULTS,
    "delivery_spans": DELIVERY_SPANS,
    "dead_letters": DEAD_LETTERS,
    "raw_changes": RAW_LINES,
    "backfill_changes": RAW_LINES,
}
