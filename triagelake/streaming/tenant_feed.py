"""The store's changes, delivered to the tenants they belong to as they land.

Each tenant has a folder of its own.  A change that lands again, in whatever file
and however late, is not delivered twice: the query's state keeps a digest of every
record, and nothing in it expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.operators import changes as ch
from triagelake.sources.tablelog import path_exists

FEED = "client_id string, record string, id string, event_id string, event_name string, event_timestamp long"
_COLUMNS = [column.split()[0] for column in FEED.split(", ")]


def tenant_changes(lines: DataFrame) -> DataFrame:
    """Every distinct usable change that has a tenant, for streams and batches alike."""
    changes = ch.parsed_changes(lines).where("error_type is null").withColumn("client_id", ch.record_tenant())
    owned = changes.where("client_id != ''").withColumn("digest", F.sha2("record", 256))
    return owned.dropDuplicates(["digest"]).select(
        "client_id", "record", "id", "event_id", "event_name", F.col("creation_ms").alias("event_timestamp")
    )


def run_tenant_feed(lines: DataFrame, root: str) -> None:
    """Deliver every change available now, resuming from the checkpoint under ``root``.

    A micro-batch has a folder of its own within each tenant's and replaces it when it
    is replayed.  Folder names are encoded, as ids may hold any character.  Rows are dealt
    by ranges of tenants, so that small tenants get one file each and large ones several.
    """
    root = root.rstrip("/")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Finding the ranges reads the rows once more, which must not run through the query's state again.
        batch.persist()
        try:
            rows = batch.withColumns({"tenant": F.url_encode("client_id"), "batch_id": F.lit(batch_id)})
            placed = rows.repartitionByRange("tenant", F.xxhash64("record")).write.mode("overwrite")
            placed.option("partitionOverwriteMode", "dynamic").partitionBy("tenant", "batch_id").parquet(f"{root}/tenants")
        finally:
            batch.unpersist()

    query = (
        tenant_changes(lines)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_tenant_feed(spark: SparkSession, root: str, client_id: str | None = None) -> DataFrame:
    """What was delivered to one tenant, or to all."""
    path = f"{root.rstrip('/')}/tenants"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FEED)
    rows = spark.read.schema(f"{FEED}, tenant string, batch_id long").parquet(path)
    if client_id is not None:
        rows = rows.where(F.col("tenant") == F.url_encode(F.lit(client_id)))
    return rows.select(*_COLUMNS)
