"""Read the pipeline's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagelake import schemas
from triagelake.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema.

    The declared schema pins column types: a file written with other types
    fails at the scan instead of changing results downstream.
    """
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
