"""The raw zone: landed change records as text lines in day folders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.functions.text import day_from_path

RAW_FOLDER = "raw"

# What raw_zone_scan returns, stated in SQL over the raw_changes table.
RAW_ZONE_SCAN_SQL = """
SELECT path, line_no, value,
       TRY_CAST(
         regexp_extract(path, '(?:^|/)year=([0-9]{4})(?:/|$)', 1) || '-' ||
         lpad(regexp_extract(path, '(?:^|/)month=([0-9]{1,2})(?:/|$)', 1), 2, '0') || '-' ||
         lpad(regexp_extract(path, '(?:^|/)day=([0-9]{1,2})(?:/|$)', 1), 2, '0') AS DATE) AS landing_day
FROM raw_changes
"""

# What raw_retention returns for as_of 2026-04-01 and 60 days, stated in SQL
# over the raw_changes table.
RAW_RETENTION_SQL = """
WITH d AS (
  SELECT TRY_CAST(
           regexp_extract(path, '(?:^|/)year=([0-9]{4})(?:/|$)', 1) || '-' ||
           lpad(regexp_extract(path, '(?:^|/)month=([0-9]{1,2})(?:/|$)', 1), 2, '0') || '-' ||
           lpad(regexp_extract(path, '(?:^|/)day=([0-9]{1,2})(?:/|$)', 1), 2, '0') AS DATE) AS landing_day
  FROM raw_changes
)
SELECT landing_day, count(*) AS lines,
       coalesce(landing_day < DATE '2026-04-01' - INTERVAL 60 DAY, false) AS expired
FROM d GROUP BY landing_day
"""


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line under ``root``, recursively: ``path, line_no, value``.

    Files are read whole (a landed file is one delivery buffer, about a
    megabyte) so each line keeps its number within the file.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("wholetext", "true")
        .text(root)
        .select(F.input_file_name().alias("file"), F.col("value").alias("text"))
    )
    rel = F.regexp_extract(F.col("file"), rf"(?:^|/)({RAW_FOLDER}/.*)$", 1)
    path = F.when(rel != "", rel).otherwise(F.col("file"))
    body = F.regexp_replace(F.col("text"), r"\n$", "")
    lines = files.select(path.alias("path"), F.posexplode(F.split(body, "\n")).alias("pos", "value"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def raw_zone_scan(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", "value", day_from_path(F.col("path")).alias("landing_day"))


def land_records(records: DataFrame, root: str, mode: str = "append") -> None:
    """Write ``record`` text lines into ``<root>/raw/year=YYYY/month=MM/day=DD`` by ``arrival``.

    ``records`` has ``record`` (one JSON text) and ``arrival`` (timestamp).
    Each record becomes exactly one line.  ``mode`` append adds files to the
    days; overwrite replaces the days that ``records`` has, and only those.
    """
    staged = records.select(
        F.date_format("arrival", "yyyy").alias("year"),
        F.date_format("arrival", "MM").alias("month"),
        F.date_format("arrival", "dd").alias("day"),
        F.regexp_replace(F.col("record"), r"[\r\n]", " ").alias("value"),
    )
    staged.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day").text(
        f"{root.rstrip('/')}/{RAW_FOLDER}"
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed records read back with their folder day: ``arrival_day, record``."""
    lines = read_raw_zone(spark, f"{root.rstrip('/')}/{RAW_FOLDER}")
    return lines.where(F.col("value") != "").select(
        day_from_path(F.col("path")).alias("arrival_day"), F.col("value").alias("record")
    )


def raw_retention(lines: DataFrame, as_of: dt.date, days: int = 60) -> DataFrame:
    """Per landing day: line count and whether the day is past retention."""
    day = day_from_path(F.col("path"))
    cutoff = F.date_sub(F.lit(as_of.isoformat()).cast("date"), days)
    return lines.groupBy(day.alias("landing_day")).agg(F.count(F.lit(1)).alias("lines")).select(
        "landing_day", "lines", F.coalesce(F.col("landing_day") < cutoff, F.lit(False)).alias("expired")
    )


def copy_lines(lines: DataFrame, root: str, mode: str = "append") -> None:
    """Write landed lines into the day folders of another raw zone."""
    day = day_from_path(F.col("path"))
    land_records(lines.select(F.col("value").alias("record"), day.cast("timestamp").alias("arrival")), root, mode)


def register_raw_zone(spark: SparkSession, table: str, raw_root: str) -> None:
    """Catalog table over the landed text files, partitioned by their day folders."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (value string, year string, month string, day string) "
        f"USING text PARTITIONED BY (year, month, day) LOCATION '{raw_root}'"
    )
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def expire_raw_days(spark: SparkSession, table: str, lines: DataFrame, as_of: dt.date, days: int = 60) -> list[dt.date]:
    """Remove expired landing days from the raw zone table, leaving other days as they are.

    Each expired day is overwritten with no rows through the table's static
    partition, so Spark itself clears the folder; silver is not touched.
    """
    expired = [
        r["landing_day"]
        for r in raw_retention(lines, as_of, days).where("expired").select("landing_day").collect()
    ]
    clear_raw_days(spark, table, expired)
    return expired


def clear_raw_days(spark: SparkSession, table: str, days: list[dt.date]) -> None:
    """Overwrite the folders of some landing days with no rows, and forget them in the catalog."""
    if not days:
        return
    view = f"no_lines_{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], "value string").createOrReplaceTempView(view)
    try:
        for day in days:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (year='{day:%Y}', month='{day:%m}', day='{day:%d}') "
                f"SELECT value FROM {view}"
            )
    finally:
        spark.catalog.dropTempView(view)
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
