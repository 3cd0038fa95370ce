"""Triage until the queue is empty.

A delivery that failed in a way that may pass (a malformed body, a store that was
busy) comes back as a whole message after the redelivery delay, with its attempt
one higher.  It may fail and come back again, until its last attempt makes it a
dead letter.  Only the deliveries that have just come back are checked in each
round; what a key's first stored delivery is, is decided over all of them at the end.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators.contracts import ContractSet
from triagelake.operators.deadletter import MESSAGE_COLUMNS
from triagelake.operators.triage import REDELIVERY_DELAY_SECONDS, decide, pre_outcomes, with_routes
from triagelake.plans.triage_job import TriageRun, write_outputs
from triagelake.session import configure
from triagelake.sources.messages import DELIVERY_KEY
from triagelake.sources.tablelog import TableLog


def redeliveries(checked: DataFrame, delivered: DataFrame) -> DataFrame:
    """The messages that failed deliveries come back as.

    ``checked`` holds deliveries with their ``pre_outcome``.  A failed one returns
    with the same body and attributes, one attempt later and after the redelivery
    delay, unless ``delivered`` already has that attempt.
    """
    failed = with_routes(checked.withColumn("outcome", F.col("pre_outcome"))).where("redeliver")
    due = failed.withColumn("attempt", F.col("attempt") + 1).withColumn(
        "received_at", F.col("received_at") + F.make_interval(secs=F.lit(REDELIVERY_DELAY_SECONDS))
    )
    return due.select(*MESSAGE_COLUMNS).join(delivered.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")


def run_until_settled(
    spark: SparkSession,
    messages: DataFrame,
    contracts: DataFrame,
    event_store: TableLog,
    store_faults: DataFrame | Callable[[DataFrame], DataFrame] | None,
    out_root: str,
    now: dt.datetime,
) -> TriageRun:
    """Triage ``messages`` and every delivery that follows from them, and write all sinks once.

    The outcomes have a column ``returned``, true for deliveries made here.  Each round is
    a folder under ``out_root`` and is written with overwrite, as the sinks are, so a run that was
    stopped can be repeated.
    """
    started = time.monotonic()
    configure(spark)
    compiled = ContractSet.from_registry(contracts)
    root = out_root.rstrip("/")
    arrived, everything, rounds = messages, None, 0
    while True:
        path = f"{root}/deliveries/round={rounds}"
        checked = pre_outcomes(arrived, compiled, store_faults).withColumn("returned", F.lit(rounds > 0))
        checked.write.mode("overwrite").parquet(path)
        latest = spark.read.schema(checked.schema).parquet(path)
        everything = latest if everything is None else everything.unionByName(latest)
        if latest.isEmpty():
            break
        arrived, rounds = redeliveries(latest, everything), rounds + 1
    path = f"{root}/outcomes"
    decide(everything, event_store.read(exclude_batch=1)).write.mode("overwrite").parquet(path)
    letters = TableLog(spark, f"{root}/dead_letters", schemas.DEAD_LETTERS)
    return write_outputs(spark.read.parquet(path), event_store, letters, root, 1, now, started)
