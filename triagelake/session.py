"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

# Settings every job needs: UTC clocks for day partitions and RFC 3339 text,
# JSON objects whose repeated keys resolve to the last value, and whole-stage
# code generation kept on for the wide projections of compiled contracts
# (one column per checked member exceeds the default limit of 100 fields).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.maxFields": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage their tables there, so it must be a location
    every executor can reach (a distributed file system or object store).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that all executors can write to"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/triagelake/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Cuts lineage, survives lost executors, and gives later joins a plain scan
    on this side, so that adaptive execution can split their skewed partitions.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over ``triagelake.inputPartitions`` before CPU-heavy work, if the session sets it.

    Meant for inputs that arrive in a few large row groups, which few tasks
    would read.  Without the setting, and for streams, rows stay where the scan
    puts them.
    """
    partitions = df.sparkSession.conf.get("triagelake.inputPartitions", None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def observed(metrics: Observation, **without_rows: object) -> dict:
    """The metrics of a written DataFrame, or ``without_rows``.

    Spark drops the metrics of a plan that turns out to have no rows while it runs.
    """
    try:
        return metrics.get
    except Py4JJavaError:
        return without_rows
