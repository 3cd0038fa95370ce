"""Write the day-partitioned silver table and keep its catalog entry in step."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triagelake import schemas
from triagelake.session import observed
from triagelake.sources.tablelog import path_exists

PARTITIONS = ["year", "month", "day"]
#: Where rows without a change time are stored, since a null partition can't be overwritten.
NO_DAY = (0, 0, 0)


def write_days(
    rows: DataFrame, table: str, root: str, schema: StructType, days_touched: set | None = None
) -> dict:
    """Write a table partitioned by year/month/day: replace the days in ``rows``, clear emptied days.

    ``rows`` holds every row of the days it covers.  With ``days_touched=None``
    it is the whole table, so any registered day missing from it is cleared;
    otherwise only days in ``days_touched`` that received no rows are.  Rows
    without a day are stored under day 0-0-0.  The rows are evaluated once, and
    those of a day gather in few files.  Dynamic overwrite leaves every other
    day untouched; an emptied day is overwritten with no rows through its static
    partition, so Spark itself clears it.
    """
    spark = rows.sparkSession
    whole = rows.withColumns({c: F.coalesce(c, F.lit(NO_DAY[0])) for c in PARTITIONS})
    if days_touched is None:
        register_day_table(spark, table, root, schema)
        days_touched = {tuple(r) for r in spark.sql(f"SELECT DISTINCT year, month, day FROM {table}").collect()}
    seen = Observation()
    (
        whole.select(*[f.name for f in schema.fields])
        .observe(seen, F.collect_set(F.struct(*PARTITIONS)).alias("days"))
        .hint("rebalance", *map(F.col, PARTITIONS))
        .sortWithinPartitions(*PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(root)
    )
    written = {tuple(day) for day in observed(seen, days=[])["days"]}
    emptied = sorted(set(days_touched) - written)
    register_day_table(spark, table, root, schema)
    if emptied:
        data_cols = [f for f in schema.fields if f.name not in PARTITIONS]
        view = f"no_rows_{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([], StructType(data_cols)).createOrReplaceTempView(view)
        try:
            for y, m, d in emptied:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (year={y}, month={m}, day={d}) "
                    f"SELECT * FROM {view}"
                )
        finally:
            spark.catalog.dropTempView(view)
        refresh_days(spark, table, root)
    return {"emptied": emptied}


def write_silver(silver: DataFrame, table: str, root: str, days_touched: set | None = None) -> dict:
    """Write silver by day, replacing changed days and clearing days left empty."""
    return write_days(silver, table, root, schemas.SILVER, days_touched)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows; those without a change time have no year, month and day."""
    rows = spark.read.schema(schemas.SILVER).parquet(root)
    return rows.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in PARTITIONS})


def register_day_table(spark: SparkSession, table: str, root: str, schema: StructType) -> None:
    """Point a catalog table, partitioned by day, at ``root`` and sync its partitions.

    An entry over another location is replaced; the files there stay.  A table
    that owns its files is left alone, as replacing it would delete them.
    """
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(table):
        facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        if _plain_path(facts.get("Location", "")) != _plain_path(root):
            if facts.get("Type") != "EXTERNAL":
                raise ValueError(f"{table} is a managed table; choose another name for the one over {root}")
            spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY (year, month, day) LOCATION '{root}'"
    )
    refresh_days(spark, table, root)


def _plain_path(location: str) -> str:
    """A location without the ways to write a local path differently."""
    return re.sub("^file:/+", "/", location).rstrip("/")


def register_silver(spark: SparkSession, table: str, root: str) -> None:
    """Create or replace the silver catalog table over ``root`` and sync its partitions."""
    register_day_table(spark, table, root, schemas.SILVER)


def refresh_days(spark: SparkSession, table: str, root: str) -> None:
    """Add new partitions and forget removed ones, then drop cached file listings."""
    if path_exists(spark, root):
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


refresh_silver = refresh_days


def partition_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(
        f"SELECT nullif(year, 0) AS year, nullif(month, 0) AS month, nullif(day, 0) AS day, count(*) AS rows FROM {table} GROUP BY ALL"
    )


def silver_sql_example(spark: SparkSession, table: str) -> DataFrame:
    """Ad-hoc SQL over silver, reading payload fields from the JSON text."""
    return spark.sql(
        f"""
        SELECT nullif(year, 0) AS year, nullif(month, 0) AS month, nullif(day, 0) AS day, event_type,
               count(*) AS events,
               count(DISTINCT client_id) AS tenants,
               sum(try_variant_get(try_parse_json(payload), '$.amount', 'double')) AS amount
        FROM {table}
        GROUP BY ALL
        """
    )
