"""The batch triage job and its sinks.

Outcomes are computed once and written to a table in the shared work folder;
every sink (event store, dead letters, retries, outcome log, counters) then
reads that table, so no sink recomputes triage or sees a half-written store.
Each sink is written under the batch id with overwrite, and the store read for
the key check leaves the batch's own rows out, so replaying a batch gives the
same outcomes and the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from triagelake import schemas
from triagelake.operators import audit, deadletter, store
from triagelake.operators.contracts import ContractSet
from triagelake.operators.store import ts_literal
from triagelake.operators.triage import TRIAGE_COLUMNS, triage
from triagelake.sources.tablelog import TableLog

OUTCOME_TABLE = "outcomes"
_log = logging.getLogger(__name__)


@dataclass
class TriageRun:
    outcomes: DataFrame
    store: TableLog
    dead_letters: TableLog
    retries: DataFrame
    outcome_log: DataFrame
    metrics: DataFrame
    retry_set: DataFrame
    dead_letter_written: bool

    def decisions(self) -> DataFrame:
        return self.outcomes.select(*TRIAGE_COLUMNS)


def _overwrite(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_dead_letters(letters: TableLog, outcomes: DataFrame, batch_id: int, now: dt.datetime) -> bool:
    """Whether the dead letters were written; if not, their messages go back to the queue.

    Only a failed write counts.  The rows come from a table that is already written, so a
    mistake in the plan shows before the write begins, and is raised.
    """
    rows = deadletter.dead_letter_rows(outcomes).withColumn("dead_lettered_at", ts_literal(now))
    try:
        letters.write_batch(rows, batch_id)
    except (Py4JJavaError, SparkRuntimeException) as error:
        _log.warning("dead letters of batch %s were not written, their messages are delivered again: %s", batch_id, error)
        return False
    return True


def write_outputs(
    outcomes: DataFrame, event_store: TableLog, letters: TableLog, root: str, batch_id: int, now: dt.datetime, started: float
) -> TriageRun:
    """Write every sink of a batch whose ``outcomes`` are in a table of their own."""
    event_store.write_batch(store.stored_event_row(outcomes, now), batch_id)
    written = _write_dead_letters(letters, outcomes, batch_id, now)
    retries = _overwrite(
        deadletter.retry_redrive(outcomes, now), f"{root}/retries/batch_id={batch_id}"
    )
    again = _overwrite(audit.retry_set(outcomes, written), f"{root}/retry_set/batch_id={batch_id}")
    metrics = _overwrite(audit.triage_metrics(outcomes), f"{root}/metrics/batch_id={batch_id}")
    duration = int((time.monotonic() - started) * 1000)
    log = _overwrite(
        audit.outcome_log(outcomes, duration, written), f"{root}/outcome_log/batch_id={batch_id}"
    )
    return TriageRun(outcomes, event_store, letters, retries, log, metrics, again, written)


def run_batch_triage(
    spark: SparkSession,
    messages: DataFrame,
    contracts: DataFrame,
    event_store: TableLog,
    store_faults: DataFrame | None,
    out_root: str,
    batch_id: int,
    now: dt.datetime,
    dead_letter_store: TableLog | None = None,
) -> TriageRun:
    """Triage one batch of messages and write every sink.

    Contracts are checked before messages are read; a contract that cannot
    be used stops the job, naming its event type.
    """
    started = time.monotonic()
    compiled = ContractSet.from_registry(contracts)
    root = out_root.rstrip("/")
    outcomes = triage(messages, compiled, event_store.read(exclude_batch=batch_id), store_faults)
    outcomes = _overwrite(outcomes, f"{root}/{OUTCOME_TABLE}/batch_id={batch_id}")

    letters = dead_letter_store or TableLog(spark, f"{root}/dead_letters", schemas.DEAD_LETTERS)
    return write_outputs(outcomes, event_store, letters, root, batch_id, now, started)
