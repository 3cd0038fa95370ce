"""Dead letters, redelivery and backlog.

The queue's redrive policy is data here: a failed delivery either becomes a
retry row visible 30 seconds after receipt, or, after its third delivery, a
dead letter with route ``redrive``.  Rejected deliveries are dead-lettered at
once with route ``direct``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.operators.store import ts_literal
from triagelake.operators.triage import MAX_DELIVERIES, REDELIVERY_DELAY_SECONDS
from triagelake.sources.messages import attribute_text

MESSAGE_COLUMNS = ["message_id", "body", "attributes", "received_at", "attempt"]

# What dead_letter_peek returns (n = 5), stated in SQL over the dead_letters table.
DEAD_LETTER_PEEK_SQL = """
SELECT message_id, attempt, received_at, body, reason
FROM (SELECT DISTINCT * FROM dead_letters)
ORDER BY received_at, message_id, attempt, dead_lettered_at
LIMIT 5
"""

# What dead_letter_reason_summary returns, stated in SQL over the dead_letters table.
DEAD_LETTER_REASON_SUMMARY_SQL = """
SELECT reason, route, count(*) AS letters,
       count(DISTINCT coalesce(attributes['client_id'].string_value, '')) AS tenants,
       min(dead_lettered_at) AS oldest, max(dead_lettered_at) AS newest,
       max(floor((epoch_us(dead_lettered_at) - epoch_us(received_at)) / 1000000))::BIGINT AS max_wait_seconds
FROM (SELECT DISTINCT * FROM dead_letters)
GROUP BY reason, route
"""


def hashable(df: DataFrame) -> DataFrame:
    """Replace map columns by their sorted entries so rows can be compared."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated in full count once; map columns keep their map type."""
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    flat = hashable(df).distinct()
    return flat.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def dead_letter_rows(outcomes: DataFrame) -> DataFrame:
    """Deliveries routed to dead letters, untouched, with reason and route."""
    routed = outcomes.where(F.col("dead_letter_route").isNotNull())
    return routed.select(
        "message_id",
        "attempt",
        "received_at",
        "body",
        "attributes",
        F.col("outcome").alias("reason"),
        F.col("dead_letter_route").alias("route"),
    )


def retry_redrive(outcomes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Retry rows for redeliveries, and redriven dead letters after the third delivery."""
    failed = outcomes.where(F.col("outcome").isin("malformed_json", "retry"))
    retry = F.col("attempt") < MAX_DELIVERIES
    visible = F.when(retry, F.col("received_at") + F.make_interval(secs=F.lit(REDELIVERY_DELAY_SECONDS)))
    return failed.select(
        "message_id",
        "attempt",
        F.when(retry, F.lit("retry")).otherwise(F.lit("redrive")).alias("route"),
        F.when(retry, F.col("attempt") + 1).alias("next_attempt"),
        visible.alias("visible_at"),
    ).withColumn(
        "state",
        F.when(F.col("route") == "redrive", F.lit("dead_lettered"))
        .when(F.col("visible_at") > ts_literal(as_of), F.lit("delayed"))
        .otherwise(F.lit("waiting")),
    )


def backlog_counts(retries: DataFrame, dead_letters: DataFrame, outcomes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Messages waiting, delayed and dead-lettered at ``as_of``; all three states appear."""
    at = ts_literal(as_of)
    spark = outcomes.sparkSession
    waiting = retries.where(F.col("route") == "retry").select(
        F.when(F.col("visible_at") <= at, F.lit("waiting")).otherwise(F.lit("delayed")).alias("state")
    )
    old = distinct_rows(dead_letters).where(F.col("dead_lettered_at") <= at).select(F.lit("dead_lettered").alias("state"))
    new = outcomes.where(F.col("dead_letter_route").isNotNull() & (F.col("received_at") <= at)).select(
        F.lit("dead_lettered").alias("state")
    )
    counted = waiting.unionByName(old).unionByName(new).groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    states = spark.createDataFrame([("waiting",), ("delayed",), ("dead_lettered",)], "state string")
    return states.join(counted, "state", "left").select(
        "state", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("messages")
    )


def dead_letter_peek(dead_letters: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` oldest dead letters; reading removes nothing."""
    rows = distinct_rows(dead_letters)
    return rows.orderBy("received_at", "message_id", "attempt", "dead_lettered_at").limit(n).select(
        "message_id", "attempt", "received_at", "body", "reason"
    )


def tenant_of(attributes: Column) -> Column:
    return attribute_text(attributes, "client_id")


def dead_letter_reason_summary(dead_letters: DataFrame) -> DataFrame:
    rows = distinct_rows(dead_letters)
    wait = F.floor(F.unix_micros(F.col("dead_lettered_at")) / 1_000_000 - F.unix_micros(F.col("received_at")) / 1_000_000)
    return rows.groupBy("reason", "route").agg(
        F.count(F.lit(1)).alias("letters"),
        F.count_distinct(tenant_of(F.col("attributes"))).alias("tenants"),
        F.min("dead_lettered_at").alias("oldest"),
        F.max("dead_lettered_at").alias("newest"),
        F.max(wait).cast("bigint").alias("max_wait_seconds"),
    )
