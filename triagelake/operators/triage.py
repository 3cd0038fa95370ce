"""Triage: one outcome, decision and route per delivery.

Plan shape (one pass over messages):

1. Project envelope and contract checks per row (narrow, before any shuffle),
   so the JSON is parsed once per input row.
2. De-duplicate deliveries with an aggregation on ``(message_id, attempt)``;
   store faults join on the same key, so that join adds no shuffle of the
   deliveries.
3. Only key columns of storable deliveries are grouped by
   ``(client_id, event_id)``; partial aggregation keeps a hot key cheap.
4. The per-key winners meet the event store's keys (key columns only) and
   join back on ``(message_id, attempt)``, where the deliveries are already
   partitioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.operators.contracts import ContractSet
from triagelake.session import checkpoint_dir, spread_for_cpu
from triagelake.sources.messages import (
    DELIVERY_KEY,
    distinct_deliveries,
    envelope_columns,
)

# Store error codes the writer may retry, and the code of a key conflict.
# Codes compare case-sensitively, as the store reports them.
RETRYABLE_CODES = (
    "ProvisionedThroughputExceededException",
    "ThrottlingException",
    "RequestLimitExceeded",
    "InternalServerError",
)
CONFLICT_CODE = "ConditionalCheckFailedException"
# Network and deadline failures carry no code, only message text.
RETRYABLE_MESSAGE_RE = r"(?i)(deadline exceeded|timeout)"

# What sink_error_classify returns, stated in SQL over the store_faults table.
SINK_ERROR_CLASSIFY_SQL = """
SELECT message_id, attempt, error_class, error_class = 'retryable' AS is_retryable
FROM (
  SELECT DISTINCT message_id, attempt,
    CASE
      WHEN error_code = 'ConditionalCheckFailedException' THEN 'conflict'
      WHEN error_code IN ('ProvisionedThroughputExceededException', 'ThrottlingException',
                          'RequestLimitExceeded', 'InternalServerError') THEN 'retryable'
      WHEN error_code IS NULL AND regexp_matches(error_message, '(?i)(deadline exceeded|timeout)') THEN 'retryable'
      ELSE 'permanent'
    END AS error_class
  FROM store_faults
)
"""

MAX_DELIVERIES = 3
REDELIVERY_DELAY_SECONDS = 30

TRIAGE_COLUMNS = [
    "message_id",
    "attempt",
    "client_id",
    "event_id",
    "event_type",
    "outcome",
    "decision",
    "redeliver",
    "dead_letter_route",
]
KEY = ["client_id", "event_id"]


def error_class(code: Column, message: Column) -> Column:
    """'conflict', 'retryable' or 'permanent' for one store write failure."""
    return (
        F.when(code == CONFLICT_CODE, F.lit("conflict"))
        .when(code.isin(*RETRYABLE_CODES), F.lit("retryable"))
        .when(code.isNull() & F.coalesce(message.rlike(RETRYABLE_MESSAGE_RE), F.lit(False)), F.lit("retryable"))
        .otherwise(F.lit("permanent"))
    )


def classify_store_errors(faults: DataFrame) -> DataFrame:
    """Store faults, one per ``(message_id, attempt)``, with their error class."""
    one = faults.groupBy(*DELIVERY_KEY).agg(
        F.min_by(F.struct("error_code", "error_message", "observed_at"), F.struct("observed_at", "error_code")).alias("f")
    ).select(*DELIVERY_KEY, "f.*")
    cls = error_class(F.col("error_code"), F.col("error_message"))
    return one.withColumn("error_class", cls).withColumn("is_retryable", cls == "retryable")


def sink_error_classify(faults: DataFrame) -> DataFrame:
    return classify_store_errors(faults).select(*DELIVERY_KEY, "error_class", "is_retryable")


def validated_deliveries(
    messages: DataFrame, contracts: ContractSet, keep_rules: bool = False, dedupe: bool = True
) -> DataFrame:
    """Distinct deliveries with envelope and contract checks.

    The JSON checks run in the scan's stage, spread over all cores, before
    the de-duplication shuffle; the VARIANT is dropped before that shuffle.
    De-duplication is an aggregation, so repeats of one delivery combine
    map-side and a hot message cannot pile up in one task.
    """
    enveloped = spread_for_cpu(messages).select("*", *envelope_columns())
    checked = contracts.annotate(enveloped, keep_rules=keep_rules).drop("parsed")
    return distinct_deliveries(checked) if dedupe else checked


def _pre_outcome() -> Column:
    return (
        F.when(~F.col("well_formed"), F.lit("malformed_json"))
        .when(~F.col("has_contract"), F.lit("unknown_event_type"))
        .when(~F.col("valid"), F.lit("contract_violation"))
        .when(F.col("event_id") == "", F.lit("invalid_key"))
        .when(F.col("error_class") == "conflict", F.lit("duplicate"))
        .when(F.col("error_class") == "retryable", F.lit("retry"))
        .when(F.col("error_class") == "permanent", F.lit("store_error"))
    )


def store_keys(stored_events: DataFrame) -> DataFrame:
    """Key columns of the event store; the only columns a key check reads."""
    return stored_events.select(*KEY)


def decision_of(outcome: Column) -> Column:
    return (
        F.when(outcome.isin("stored", "duplicate"), F.lit("ACK"))
        .when(outcome == "retry", F.lit("RETRY"))
        .when(outcome == "malformed_json", F.lit(None).cast("string"))
        .otherwise(F.lit("TO_DLQ"))
    )


def with_routes(df: DataFrame) -> DataFrame:
    """Add decision, redeliver and dead_letter_route from outcome and attempt."""
    retried = F.col("outcome").isin("malformed_json", "retry")
    decision = decision_of(F.col("outcome"))
    return (
        df.withColumn("decision", decision)
        .withColumn("redeliver", retried & (F.col("attempt") < MAX_DELIVERIES))
        .withColumn(
            "dead_letter_route",
            F.when(decision == "TO_DLQ", F.lit("direct")).when(
                retried & (F.col("attempt") >= MAX_DELIVERIES), F.lit("redrive")
            ),
        )
    )


def pre_outcomes(
    messages: DataFrame,
    contracts: ContractSet,
    store_faults: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Distinct deliveries with every outcome that does not depend on other deliveries.

    ``pre_outcome`` is null for storable deliveries, whose outcome (stored or
    duplicate) is decided per key by :func:`decide`.

    ``store_faults`` is either a table of write failures per delivery
    (``message_id, attempt, error_code, error_message, observed_at``) or a
    persister plug-in: a function that receives the deliveries that reach
    the store (valid, with a non-empty event id) and returns that table, for
    example from ``mapInArrow`` calls to a row-wise store.
    """
    deliveries = validated_deliveries(messages, contracts, dedupe=dedupe)
    if callable(store_faults):
        if not deliveries.isStreaming:
            checkpoint_dir(deliveries.sparkSession)
            deliveries = deliveries.checkpoint()
        reaching = deliveries.where(
            F.col("well_formed") & F.col("has_contract") & F.col("valid") & (F.col("event_id") != "")
        )
        store_faults = store_faults(reaching)
    if store_faults is not None:
        faults = classify_store_errors(store_faults).select(
            *DELIVERY_KEY, "error_class", "error_code", "error_message"
        )
        deliveries = deliveries.join(faults, DELIVERY_KEY, "left")
    else:
        deliveries = (
            deliveries.withColumn("error_class", F.lit(None).cast("string"))
            .withColumn("error_code", F.lit(None).cast("string"))
            .withColumn("error_message", F.lit(None).cast("string"))
        )
    return deliveries.withColumn("pre_outcome", _pre_outcome())


def first_candidates(pre: DataFrame) -> DataFrame:
    """Per key, the earliest storable delivery as ``first`` (received_at, message_id, attempt)."""
    return (
        pre.where(F.col("pre_outcome").isNull())
        .groupBy(*KEY)
        .agg(F.min(F.struct(*[F.col(c) for c in ("received_at", "message_id", "attempt")])).alias("first"))
    )


def decide(pre: DataFrame, stored_events: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Final outcomes: the first storable delivery of a key not yet stored is stored,
    every other storable delivery is a duplicate."""
    first = first_candidates(pre) if firsts is None else firsts
    winners = first.join(store_keys(stored_events), KEY, "left_anti").select(
        F.col("first.message_id").alias("message_id"),
        F.col("first.attempt").alias("attempt"),
        F.lit(True).alias("is_winner"),
    )
    judged = pre.join(winners, DELIVERY_KEY, "left")
    outcome = F.coalesce(
        F.col("pre_outcome"),
        F.when(F.col("is_winner"), F.lit("stored")).otherwise(F.lit("duplicate")),
    )
    return with_routes(judged.withColumn("outcome", outcome).drop("pre_outcome", "is_winner"))


def triage(
    messages: DataFrame,
    contracts: ContractSet,
    stored_events: DataFrame,
    store_faults: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every delivery with its outcome, decision and route, plus the message columns.

    Outcome, first that applies: malformed_json, unknown_event_type,
    contract_violation, invalid_key, the store fault's class (conflict gives
    duplicate, retryable gives retry, permanent gives store_error), duplicate
    when the key is stored or an earlier delivery of it is stored, else stored.
    """
    pre = pre_outcomes(messages, contracts, store_faults)
    # Both the per-key decision and the final join read the checked
    # deliveries; checkpointing them cuts the lineage and checks each body once.
    checkpoint_dir(pre.sparkSession)
    return decide(pre.checkpoint(), stored_events)


def triage_decision(messages, contracts, stored_events, store_faults) -> DataFrame:
    return triage(messages, contracts, stored_events, store_faults).select(*TRIAGE_COLUMNS)


def storable(deliveries: DataFrame) -> Column:
    return (
        F.col("well_formed") & F.col("has_contract") & F.col("valid") & (F.col("event_id") != "")
    )


def first_write_wins(messages: DataFrame, contracts: ContractSet) -> DataFrame:
    """Per key, the first valid delivery by (received_at, message_id, attempt)."""
    d = validated_deliveries(messages, contracts)
    cands = d.where(storable(d))
    agg = cands.groupBy(*KEY).agg(
        F.min_by(
            F.struct("message_id", "attempt", "received_at", F.col("body").alias("payload")),
            F.struct("received_at", "message_id", "attempt"),
        ).alias("w"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return agg.select(*KEY, "w.message_id", "w.attempt", "w.received_at", "w.payload", "candidates")


def new_events_only(messages, contracts, stored_events) -> DataFrame:
    fww = first_write_wins(messages, contracts)
    return fww.join(store_keys(stored_events), KEY, "left_anti").select(*KEY, "message_id", "attempt")


def conflicting_duplicates(messages, contracts, stored_events) -> DataFrame:
    """Keys whose valid deliveries carry two or more distinct bodies."""
    d = validated_deliveries(messages, contracts)
    cands = d.where(storable(d))
    agg = cands.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.min_by("message_id", F.struct("received_at", "message_id", "attempt")).alias("winner"),
    ).where(F.col("distinct_bodies") >= 2)
    stored = store_keys(stored_events).distinct().withColumn("already_stored", F.lit(True))
    joined = agg.join(stored, KEY, "left")
    already = F.coalesce(F.col("already_stored"), F.lit(False))
    return joined.select(
        *KEY,
        "candidates",
        "distinct_bodies",
        F.when(~already, F.col("winner")).alias("kept_message_id"),
        already.alias("already_stored"),
    )
