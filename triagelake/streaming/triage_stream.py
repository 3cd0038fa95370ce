"""Continuous triage over messages arriving as files.

Each micro-batch is handled by ``foreachBatch``; every output is written
under the micro-batch id with overwrite, so a replayed micro-batch (after a
stop inside it) rewrites its own rows instead of adding copies.  Keys never
expire: the first storable delivery of a key, by (received_at, message_id,
attempt) across all micro-batches, decides the outcome, and deliveries are
de-duplicated across micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import audit, deadletter, store
from triagelake.operators.contracts import ContractSet
from triagelake.operators.store import ts_literal
from triagelake.operators.triage import (
    KEY,
    TRIAGE_COLUMNS,
    decide,
    first_candidates,
    pre_outcomes,
)
from triagelake.session import staged
from triagelake.sources.messages import DELIVERY_KEY, distinct_deliveries
from triagelake.sources.tablelog import TableLog


class StreamTriage:
    def __init__(
        self,
        spark: SparkSession,
        contracts: DataFrame,
        stored_events: DataFrame,
        store_faults: DataFrame | None,
        root: str,
        now: dt.datetime,
    ):
        self.spark = spark
        self.compiled = ContractSet.from_registry(contracts)
        self.faults = store_faults
        self.root = root.rstrip("/")
        self.now = now
        self.base_store = stored_events
        self.deliveries_root = f"{self.root}/deliveries"
        self.event_store = TableLog(spark, f"{self.root}/event_store", schemas.STORED_EVENTS, stored_events)
        self.candidates = None
        self.dead_letters = TableLog(spark, f"{self.root}/dead_letters", schemas.DEAD_LETTERS)

    # -- state -----------------------------------------------------------------

    def _deliveries(self, exclude_batch: int | None = None) -> DataFrame | None:
        from triagelake.sources.tablelog import path_exists

        if not path_exists(self.spark, self.deliveries_root):
            return None
        df = self.spark.read.parquet(self.deliveries_root)
        if exclude_batch is not None:
            df = df.where(F.col("batch_id") != exclude_batch)
        return df.drop("batch_id")

    def decisions(self) -> DataFrame:
        """Outcomes of every delivery seen so far, as batch triage gives them."""
        all_pre = self._deliveries()
        if all_pre is None:
            schema = "message_id string, attempt int, client_id string, event_id string, event_type string, " \
                     "outcome string, decision string, redeliver boolean, dead_letter_route string"
            return self.spark.createDataFrame([], schema)
        # Decided from a table without bodies, which only tell apart rows of one delivery.
        rows = all_pre.select(*DELIVERY_KEY, "received_at", "body", *KEY, "event_type", "pre_outcome")
        return decide(staged(distinct_deliveries(rows).drop("body"), "deliveries"), self.base_store).select(*TRIAGE_COLUMNS)

    # -- one micro-batch ---------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        pre = pre_outcomes(batch, self.compiled, self.faults)
        pre.write.mode("overwrite").parquet(f"{self.deliveries_root}/batch_id={batch_id}")
        pre = spark.read.parquet(f"{self.deliveries_root}/batch_id={batch_id}").drop("batch_id")
        earlier = self._deliveries(exclude_batch=batch_id)
        fresh = pre if earlier is None else pre.join(earlier.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")

        # Keys touched by this batch, decided against every delivery seen so far.
        touched = pre.where(F.col("pre_outcome").isNull()).select(*KEY).distinct()
        history = pre if earlier is None else earlier.unionByName(pre)
        firsts = first_candidates(history.join(touched, KEY, "left_semi"))
        decided = decide(fresh, self.event_store.read(exclude_batch=batch_id), firsts)
        # Written once, so that each output reads the outcomes instead of joining the history again.
        decided.write.mode("overwrite").parquet(f"{self.root}/outcomes/batch_id={batch_id}")
        decided = spark.read.schema(decided.schema).parquet(f"{self.root}/outcomes/batch_id={batch_id}")

        self.event_store.write_batch(store.stored_event_row(decided, self.now), batch_id)
        letters = deadletter.dead_letter_rows(decided).withColumn("dead_lettered_at", ts_literal(self.now))
        self.dead_letters.write_batch(letters, batch_id)
        audit.outcome_log(decided, 0, True).write.mode("overwrite").parquet(
            f"{self.root}/outcome_log/batch_id={batch_id}"
        )
        audit.triage_metrics(decided).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.root}/metrics/batch_id={batch_id}"
        )


def read_message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a file stream, read with the declared message schema."""
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream_triage(
    spark: SparkSession,
    source: str,
    contracts: DataFrame,
    stored_events: DataFrame,
    store_faults: DataFrame | None,
    root: str,
    checkpoint: str,
    now: dt.datetime,
    max_files_per_trigger: int | None = None,
) -> StreamTriage:
    """Process every file available now, resuming from ``checkpoint``, then stop."""
    job = StreamTriage(spark, contracts, stored_events, store_faults, root, now)
    query = (
        read_message_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(job.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job
