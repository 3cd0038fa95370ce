"""Incremental silver from newly landed raw files, as a checkpointed file stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triagelake import schemas
from triagelake.plans.lake_job import IncrementalSilver


def read_raw_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw lines (``path, line_no, value``) as a file stream in arrival order."""
    reader = spark.readStream.schema(schemas.RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_incremental_silver(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    silver_table: str,
    processed_at_of: Callable[[int], dt.datetime],
) -> IncrementalSilver:
    """Apply every available increment, resuming from the checkpoint under ``root``.

    ``processed_at_of`` gives each increment's processing time from its id, so
    a replayed increment gets the same time and writes the same rows.
    """
    job = IncrementalSilver(spark, root, silver_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        job.apply(batch, batch_id, processed_at_of(batch_id))

    query = (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job
