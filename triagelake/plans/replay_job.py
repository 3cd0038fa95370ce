"""Re-validate dead letters against today's contracts and store those that pass."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import store
from triagelake.operators.contracts import ContractSet
from triagelake.operators.triage import triage
from triagelake.sources.tablelog import TableLog


@dataclass
class ReplayRun:
    replayed: DataFrame
    remaining_dead_letters: DataFrame


def run_dead_letter_replay(
    spark: SparkSession,
    dead_letters: DataFrame,
    contracts: DataFrame,
    event_store: TableLog,
    root: str,
    batch_id: int,
    now: dt.datetime,
) -> ReplayRun:
    """Treat each dead letter as a delivery and triage it again, with no store faults.

    Stored events are appended to the event store under ``batch_id``; the
    dead letters that were stored or found duplicate are left out of the
    dead-letter table written under ``root``.
    """
    compiled = ContractSet.from_registry(contracts)
    outcomes = triage(dead_letters, compiled, event_store.read(exclude_batch=batch_id), None)
    path = f"{root.rstrip('/')}/replay_outcomes"
    outcomes.write.mode("overwrite").parquet(path)
    outcomes = spark.read.parquet(path)
    event_store.write_batch(store.stored_event_row(outcomes, now), batch_id)
    done = outcomes.where(F.col("outcome").isin("stored", "duplicate")).select("message_id", "attempt")
    remaining = dead_letters.join(done, ["message_id", "attempt"], "left_anti")
    remaining_path = f"{root.rstrip('/')}/dead_letters"
    remaining.select(*[f.name for f in schemas.DEAD_LETTERS.fields]).write.mode("overwrite").parquet(remaining_path)
    settled = F.col("outcome").isin("stored", "duplicate")
    replayed = outcomes.select(
        "message_id",
        "attempt",
        "client_id",
        "event_id",
        "event_type",
        "reason",
        F.when(settled, F.col("outcome")).otherwise(F.lit("still_failing")).alias("replay_outcome"),
        F.when(~settled, F.col("outcome")).alias("new_reason"),
    )
    return ReplayRun(replayed, spark.read.schema(schemas.DEAD_LETTERS).parquet(remaining_path))
