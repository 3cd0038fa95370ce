"""Append-only Parquet tables made of one folder per batch.

A batch is written with overwrite into ``<root>/batch_id=<id>``, so replaying a
batch replaces its own rows instead of adding a second copy.  Readers see a
fixed base table (for example the rows that predate this pipeline) plus every
batch folder.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class TableLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base

    def _batches(self) -> DataFrame | None:
        if not path_exists(self.spark, self.root):
            return None
        df = self.spark.read.parquet(self.root)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        return df.select(*cols, F.col("batch_id").cast("long").alias("batch_id"))

    def read(self, exclude_batch: int | None = None) -> DataFrame:
        """Base rows plus all batches, leaving out ``exclude_batch`` (for replays)."""
        names = [f.name for f in self.schema.fields]
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*names))
        batches = self._batches()
        if batches is not None:
            if exclude_batch is not None:
                batches = batches.where(F.col("batch_id") != exclude_batch)
            parts.append(batches.select(*names))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        names = [f.name for f in self.schema.fields]
        df.select(*names).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
