"""Outcome log, triage counters and delivery reports over triage outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelake.sources.messages import DELIVERY_KEY

# What store_error_summary returns, stated in SQL over the store_faults table.
STORE_ERROR_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM store_faults),
c AS (
  SELECT *, CASE
      WHEN error_code = 'ConditionalCheckFailedException' THEN 'conflict'
      WHEN error_code IN ('ProvisionedThroughputExceededException', 'ThrottlingException',
                          'RequestLimitExceeded', 'InternalServerError') THEN 'retryable'
      WHEN error_code IS NULL AND regexp_matches(error_message, '(?i)(deadline exceeded|timeout)') THEN 'retryable'
      ELSE 'permanent' END AS error_class
  FROM f
)
SELECT error_code, error_class, count(*) AS failures, count(DISTINCT message_id) AS messages,
       min(observed_at) AS first_at, max(observed_at) AS last_at
FROM c GROUP BY error_code, error_class
"""

ERROR_TEXT = {
    "malformed_json": "malformed json body",
    "unknown_event_type": "invalid payload: no contract for event type",
    "contract_violation": "invalid payload: contract violated",
    "invalid_key": "invalid key: empty event_id",
}


def error_text(outcome: Column) -> Column:
    out = None
    for name, text in ERROR_TEXT.items():
        out = (F.when if out is None else out.when)(outcome == name, F.lit(text))
    store = F.concat_ws(": ", F.coalesce(F.col("error_code"), F.lit("store error")), F.col("error_message"))
    return out.when(outcome.isin("retry", "store_error"), store)


def outcome_log(outcomes: DataFrame, duration_ms: int = 0, dead_letter_written: bool = True) -> DataFrame:
    """One structured log record per delivery."""
    failed = ~F.col("outcome").isin("stored", "duplicate")
    violations = F.concat(
        F.lit(": "),
        F.array_join(F.transform("violations", lambda v: F.concat(v["path"], F.lit(" "), v["keyword"])), ", "),
    )
    err = F.when(
        F.col("outcome") == "contract_violation",
        F.concat(F.lit(ERROR_TEXT["contract_violation"]), F.coalesce(violations, F.lit(""))),
    ).otherwise(error_text(F.col("outcome")))
    return outcomes.select(
        "message_id",
        "attempt",
        "client_id",
        "event_id",
        "event_type",
        F.col("decision").alias("processing_decision"),
        F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(failed, err).alias("error"),
        (F.col("outcome") == "retry").alias("is_retryable"),
        (F.col("outcome") == "duplicate").alias("is_idempotency_error"),
        (F.col("dead_letter_route").isNotNull() & F.lit(dead_letter_written)).alias("sent_to_dlq"),
        F.lit(max(0, int(duration_ms))).cast("bigint").alias("duration_ms"),
    )


def triage_metrics(outcomes: DataFrame) -> DataFrame:
    """One row of counters; stored + duplicates = acknowledged and
    malformed + acknowledged + retried + rejected = received."""
    o, d = F.col("outcome"), F.col("decision")
    return outcomes.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(o == "malformed_json").alias("malformed"),
        F.count_if(d == "ACK").alias("acknowledged"),
        F.count_if(o == "stored").alias("stored"),
        F.count_if(o == "duplicate").alias("duplicates"),
        F.count_if(d == "RETRY").alias("retried"),
        F.count_if(F.col("redeliver")).alias("redelivered"),
        F.count_if(F.col("dead_letter_route").isNotNull()).alias("dead_lettered"),
        F.count_if(d == "TO_DLQ").alias("rejected"),
    )


def retry_set(outcomes: DataFrame, dead_letter_written: bool = True) -> DataFrame:
    """Deliveries the queue must deliver again; the rest of the batch is done."""
    again = F.col("redeliver")
    if not dead_letter_written:
        again = again | F.col("dead_letter_route").isNotNull()
    return outcomes.where(again).select("message_id", "attempt")


def rejection_summary_by_tenant(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("client_id", "event_type", "outcome").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages")
    )


def tenant_daily_volume(outcomes: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return outcomes.groupBy("client_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(o == "stored").alias("stored"),
        F.count_if(o == "duplicate").alias("duplicates"),
        F.count_if(F.col("decision") == "TO_DLQ").alias("rejected"),
        F.count_if(F.col("redeliver")).alias("retried"),
        F.count_if(o == "malformed_json").alias("malformed"),
    )


def redelivery_profile(outcomes: DataFrame) -> DataFrame:
    per_message = outcomes.groupBy("message_id").agg(
        F.count_distinct("attempt").alias("deliveries"),
        F.max_by("outcome", "attempt").alias("final_outcome"),
    )
    return per_message.groupBy("deliveries", "final_outcome").agg(F.count(F.lit(1)).alias("messages"))


def store_error_summary(classified_faults: DataFrame) -> DataFrame:
    return classified_faults.groupBy("error_code", "error_class").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("message_id").alias("messages"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def delivery_latency(outcomes: DataFrame, spans: DataFrame) -> DataFrame:
    """How long triage worked on deliveries, per event type and outcome, in whole milliseconds.

    ``spans`` has ``message_id, attempt, started_at, ended_at``.  Deliveries are
    first counted by duration, so the exact percentiles come from a running
    count over the distinct durations, however many deliveries a group has.
    A span that ends before it starts has no duration.
    """
    group = ["event_type", "outcome"]
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    timed = spans.dropDuplicates(DELIVERY_KEY).select(
        *DELIVERY_KEY,
        F.when(micros >= 0, F.floor(micros / 1000)).alias("ms"),
        F.col("ended_at").isNull().alias("cut_off"),
    )
    by_duration = outcomes.select(*DELIVERY_KEY, *group).join(timed, DELIVERY_KEY, "left").groupBy(*group, "ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("cut_off").alias("cut_off")
    )
    whole = Window.partitionBy(*group)
    n_timed = F.when(F.col("ms").isNotNull(), F.col("n")).otherwise(0)
    ranked = by_duration.select(
        "*",
        n_timed.alias("timed"),
        F.sum(n_timed).over(whole).alias("total"),
        F.sum(n_timed).over(whole.orderBy("ms")).alias("up_to"),
    )
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("deliveries"),
        F.sum("timed").alias("timed"),
        F.sum("cut_off").alias("unfinished"),
        *[
            F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("ms"))).alias(f"p{p}_ms")
            for p in (50, 95, 99)
        ],
        F.max("ms").alias("max_ms"),
    )


MINUTE_US = 60_000_000
SERVICE_TIMEOUT_SECONDS = 30


def triage_concurrency(spans: DataFrame, timeout: int = SERVICE_TIMEOUT_SECONDS) -> DataFrame:
    """How many deliveries triage works on at once, for each minute in which it works on any.

    A span runs from ``started_at`` until before ``ended_at``, for ``timeout`` seconds at most and
    where its end is unknown.  ``peak`` is the greatest number that run at one instant.  Starts and
    ends are first added up within each second and then over a minute's seconds, so a busy minute
    is shared by many tasks.
    """
    start = F.unix_micros("started_at")
    latest = start + F.lit(timeout * 1_000_000)
    runs = spans.select(start.alias("start"), F.least(F.unix_micros("ended_at"), latest).alias("end")).where("end > start")

    def minute_of(at: Column) -> Column:
        return at - F.pmod(at, F.lit(MINUTE_US))

    minutes = F.sequence(minute_of(F.col("start")), minute_of(F.col("end") - 1), F.lit(MINUTE_US))
    parts = runs.select("start", "end", F.explode(minutes).alias("minute"))
    first, last = F.greatest("start", "minute"), F.least(F.col("end"), F.col("minute") + MINUTE_US)

    def edge(at: Column, change: int, started: Column, busy: Column) -> Column:
        return F.struct(
            at.alias("at"), F.lit(change).alias("change"), started.cast("int").alias("started"), busy.alias("busy_us")
        )

    edges = F.array(
        edge(first, 1, F.col("start") >= F.col("minute"), last - first), edge(last, -1, F.lit(0), F.lit(0).cast("long"))
    )
    # What ends and starts at the same instant doesn't overlap, so instants count as a whole.
    instants = parts.select("minute", F.explode(edges).alias("e")).groupBy("minute", F.col("e.at").alias("at")).agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("change", "started", "busy_us")]
    )
    second = F.floor((F.col("at") - F.col("minute")) / 1_000_000).alias("second")
    running = F.sum("change").over(Window.partitionBy("minute", "second").orderBy("at"))
    seconds = instants.select("*", second).withColumn("running", running).groupBy("minute", "second").agg(
        F.max("running").alias("highest"), *[F.sum(c).alias(c) for c in ("change", "started", "busy_us")]
    )
    before = F.sum("change").over(Window.partitionBy("minute").orderBy("second")) - F.col("change")
    return seconds.withColumn("peak", before + F.col("highest")).groupBy("minute").agg(
        F.sum("started").alias("started"), F.max("peak").alias("peak"), F.sum("busy_us").alias("busy_us")
    ).withColumn("minute", F.timestamp_micros("minute"))
