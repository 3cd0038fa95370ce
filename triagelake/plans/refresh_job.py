"""Triage a batch, land its new store rows as change records, and refresh silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import changes as ch
from triagelake.operators import store
from triagelake.operators.store import ts_literal
from triagelake.plans import lake_job, triage_job
from triagelake.sources import raw_zone as rz
from triagelake.sources.tablelog import TableLog


def insert_records(store_rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Store rows as INSERT change records (JSON text) arriving at ``now``."""
    ms = F.lit(int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if now.tzinfo is None
               else int(now.timestamp() * 1000)).cast("bigint")
    image = [F.struct(F.col(c).alias("S")).alias(c) for c in ch.IMAGE_FIELDS]
    record = ch.change_record_json(F.lit("INSERT"), F.col("id"), F.col("event_id"), image, ms)
    return store_rows.select(record.alias("record"), ts_literal(now).alias("arrival"))


def run_end_to_end_refresh(
    spark: SparkSession,
    messages: DataFrame,
    contracts: DataFrame,
    stored_events: DataFrame,
    store_faults: DataFrame,
    raw_lines: DataFrame,
    root: str,
    silver_table: str,
    now: dt.datetime,
    batch_id: int = 1,
) -> DataFrame:
    root = root.rstrip("/")
    event_store = TableLog(spark, f"{root}/event_store", schemas.STORED_EVENTS, stored_events)
    run = triage_job.run_batch_triage(
        spark, messages, contracts, event_store, store_faults, f"{root}/triage", batch_id, now
    )
    new_rows = store.stored_event_row(run.outcomes, now)
    rz.land_records(insert_records(new_rows, now), f"{root}/landing")
    landed = rz.read_raw_zone(spark, f"{root}/landing/{rz.RAW_FOLDER}")
    lines = raw_lines.select("path", "line_no", "value").unionByName(landed)
    lake = lake_job.run_raw_to_silver(spark, lines, f"{root}/lake", silver_table, f"{root}/silver", now)
    return lake.silver
