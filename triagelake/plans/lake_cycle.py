"""The lake from day to day: land changes, refresh silver, expire old raw folders.

Silver and its state of latest changes, deletes included, outlive the raw files
that they came from.  So an old change that lands late can't revive a key whose
delete has expired from the raw zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.functions.text import day_from_path
from triagelake.operators import changes as ch
from triagelake.plans.lake_job import STAGED_COLUMNS, IncrementalSilver
from triagelake.session import work_root
from triagelake.sources import raw_zone as rz
from triagelake.sources.tablelog import path_exists

RETENTION_DAYS = 60
_UNDATED = dt.date.max


class LakeCycle:
    """One lake under ``root``: its raw zone, its silver table and the state behind it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver_table: str,
        days: int = RETENTION_DAYS,
        processed_at_of: Callable[[dt.date], dt.datetime] = lambda day: dt.datetime.combine(day, dt.time()),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.days = days
        self.processed_at_of = processed_at_of
        self.increments = IncrementalSilver(spark, self.root, silver_table)
        self.raw_table = f"{silver_table}_raw"
        self.raw_root = f"{self.root}/{rz.RAW_FOLDER}"

    def landed_days(self) -> list[dt.date]:
        """The days in the raw zone, undated lines as the last of all days."""
        if not path_exists(self.spark, self.raw_root):
            return []
        rz.register_raw_zone(self.spark, self.raw_table, self.raw_root)
        days = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.raw_table}").collect():
            parts = dict(part.split("=") for part in row[0].split("/"))
            dated = all(value.isdigit() for value in parts.values())
            days.append(dt.date(*(int(parts[name]) for name in ("year", "month", "day"))) if dated else _UNDATED)
        return sorted(days)

    def run(self, lines: DataFrame) -> None:
        """Work through landed lines (``path, value``) by landing day, oldest first.

        The last day in the raw zone is taken up again, as a run may have stopped in it;
        doing a day twice changes nothing.  Lines without a date come last and never expire.
        """
        landing = F.coalesce(day_from_path(F.col("path")), F.lit(_UNDATED)).alias("landing")
        backlog = self._by_day(lines.select("*", landing), "lines")
        changes = self._by_day(ch.parsed_changes(lines).select(*STAGED_COLUMNS, landing), "changes")
        landed = self.landed_days()
        for day in sorted(r[0] for r in backlog.select("landing").distinct().collect()):
            if not landed or day >= landed[-1]:
                today = F.col("landing") == F.lit(day)
                self._day(backlog.where(today), changes.where(today), day, landed)
                landed = [kept for kept in landed if not self._expired(kept, day)] + [day]

    def _by_day(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows in a folder for each landing day, so that a day's work reads only its own."""
        path = f"{work_root(self.spark, 'backlog')}/{name}"
        rows.write.partitionBy("landing").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _expired(self, landed: dt.date, day: dt.date) -> bool:
        return day != _UNDATED and landed < day - dt.timedelta(days=self.days)

    def _day(self, lines: DataFrame, changes: DataFrame, day: dt.date, landed: list[dt.date]) -> None:
        rz.copy_lines(lines, self.root, mode="overwrite")
        self.increments.apply_changes(changes, day.toordinal(), self.processed_at_of(day))
        if expired := [old for old in landed if self._expired(old, day)]:
            rz.register_raw_zone(self.spark, self.raw_table, self.raw_root)
            rz.clear_raw_days(self.spark, self.raw_table, expired)

    def silver(self) -> DataFrame:
        return self.increments.silver()

    def silver_with_origin(self) -> DataFrame:
        """Silver, with ``in_raw`` telling whether the change that a row comes from is still in the raw zone."""
        same = ["id", "event_id", "event_name", "event_timestamp", "payload"]
        raw = ch.change_flatten(ch.parsed_changes(rz.read_raw_zone(self.spark, self.raw_root)))
        key = F.struct(*same)
        digest = F.sha2(F.to_json(key, {"ignoreNullFields": "false"}), 256).alias("change")
        left = raw.select(digest).distinct().withColumn("in_raw", F.lit(True))
        rows = self.silver().withColumn("change", digest).join(left, "change", "left").drop("change")
        return rows.withColumn("in_raw", F.coalesce("in_raw", F.lit(False)))
