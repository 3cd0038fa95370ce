"""Raw change lines to the silver table, as a full rebuild or increment by increment."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from triagelake import schemas
from triagelake.operators import changes as ch
from triagelake.operators import silver as sv
from triagelake.session import observed
from triagelake.sources import silver_table as st
from triagelake.sources.tablelog import path_exists

STAGED_COLUMNS = [
    "path", "line_no", "seq", "record", "error_type", "id", "event_id", "new_client_id", "new_payload",
    "new_event_type", "event_name", "creation_ms",
]


@dataclass
class LakeRun:
    silver: DataFrame
    quarantine: DataFrame
    counts: dict


def stage_changes(lines: DataFrame, path: str) -> tuple[DataFrame, Observation, Observation]:
    """Split and parse every raw line once and write the records to ``path``.

    Both the quarantine and silver read this staged table, so JSON is parsed
    once per record and lineage is cut before the key shuffle.  Only the quarantine
    needs a record's text, so that of the others isn't written.
    """
    read_obs = Observation("raw_read")
    rec_obs = Observation("raw_records")
    observed = lines.observe(read_obs, F.count(F.lit(1)).alias("raw_lines"))
    set_aside = F.when(F.col("error_type").isNotNull(), F.col("record"))
    staged = ch.parsed_changes(observed).select(*STAGED_COLUMNS).withColumn("record", set_aside).observe(
        rec_obs,
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(F.col("error_type").isNotNull()).alias("quarantined"),
    )
    staged.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path), read_obs, rec_obs


def write_quarantine(staged: DataFrame, root: str) -> DataFrame:
    """Quarantined records, partitioned by landing day and error type."""
    q = ch.raw_quarantine(staged)
    q.write.mode("overwrite").partitionBy("landing_day", "error_type").parquet(root)
    return q.sparkSession.read.schema(q.schema).parquet(root).select(*q.columns)


def run_raw_to_silver(
    spark: SparkSession,
    lines: DataFrame,
    work: str,
    silver_table: str,
    silver_root: str,
    processed_at: dt.datetime,
) -> LakeRun:
    """Full rebuild: every raw line to silver; quarantine; register; report counts."""
    staged, read_obs, rec_obs = stage_changes(lines, f"{work}/staged")
    quarantine = write_quarantine(staged, f"{work}/quarantine")
    rows = sv.silver_rows(ch.change_flatten(staged), processed_at)
    out_obs = Observation("silver_rows")
    rows = rows.observe(out_obs, F.count(F.lit(1)).alias("silver_rows"))
    st.write_silver(rows, silver_table, silver_root)
    counts = {
        **observed(read_obs, raw_lines=0), **observed(rec_obs, raw_records=0, quarantined=0), **observed(out_obs, silver_rows=0)
    }
    counts["parsed"] = counts["raw_records"] - counts["quarantined"]
    return LakeRun(st.read_silver(spark, silver_root), quarantine, counts)


def layer_counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    cols = ["raw_lines", "raw_records", "quarantined", "parsed", "silver_rows"]
    return spark.createDataFrame([tuple(int(counts[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


# ----------------------------------------------------------------------------
# Incremental silver
# ----------------------------------------------------------------------------

STATE = StructType(
    [
        StructField("id", StringType()),
        StructField("event_id", StringType()),
        StructField("event_name", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("payload", StringType()),
        StructField("bucket", IntegerType()),
        StructField("increment", LongType()),
    ]
)
BUCKETS = 64


def _same_key(a: str, b: str) -> Column:
    """Keys compare with nulls, as grouping does."""
    return (F.col(f"{a}.id") == F.col(f"{b}.id")) & F.col(f"{a}.event_id").eqNullSafe(F.col(f"{b}.event_id"))


def _day(row: str) -> Column:
    """The day that a row of silver lies in, as one number; zero without a change time."""
    at = F.timestamp_seconds(F.floor(F.col(f"{row}.event_timestamp") / 1000))
    return F.coalesce(F.year(at) * 10000 + F.month(at) * 100 + F.dayofmonth(at), F.lit(0))


class IncrementalSilver:
    """Merge newly landed raw lines into silver, one increment at a time.

    The state behind silver is each key's latest change so far, deletes included.
    It only ever gains rows: an increment adds the changes that beat their key's
    latest one, in a partition for each bucket of keys.  An increment

    1. reduces its own records to one change for each key;
    2. compares them with the state of those keys' buckets;
    3. rewrites the days of silver that the winning changes leave or enter;
    4. adds the winning changes to the state.

    Change time decides, not arrival, so a late old change never wins, and a tie
    keeps the earlier one.  The state goes last: until it is written, a replay
    still finds what has to change in silver, and afterwards nothing does.
    """

    def __init__(self, spark: SparkSession, root: str, silver_table: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_root = f"{self.root}/silver"
        self.state_root = f"{self.root}/state"
        self.silver_table = silver_table
        self.buckets = buckets

    def _state(self, keys: DataFrame) -> DataFrame:
        """The latest changes of some keys (``id, event_id, bucket``), of whose buckets alone files are read."""
        if not path_exists(self.spark, self.state_root):
            return self.spark.createDataFrame([], STATE)
        buckets = [r[0] for r in keys.select("bucket").distinct().collect()]
        rows = self.spark.read.schema(STATE).parquet(self.state_root).where(F.col("bucket").isin(buckets))
        rows = rows.alias("old").join(keys.alias("new"), _same_key("old", "new"), "left_semi")
        return sv.latest_state(rows.withColumns({c: F.lit(None).cast("string") for c in ("client_id", "event_type")}))

    def apply(self, lines: DataFrame, increment: int, processed_at: dt.datetime) -> dict:
        """Merge landed lines; returns the days of silver that were rewritten."""
        staged, _, _ = stage_changes(lines, f"{self.root}/work/increment={increment}/staged")
        return self.apply_changes(staged, increment, processed_at)

    def apply_changes(self, changes: DataFrame, increment: int, processed_at: dt.datetime) -> dict:
        """As ``apply``, for records that are parsed already."""
        work = f"{self.root}/work/increment={increment}"
        new = sv.latest_state(ch.change_flatten(changes)).withColumn(
            "bucket", F.pmod(F.xxhash64(*sv.KEY), F.lit(self.buckets)).cast("int")
        )
        new.write.mode("overwrite").parquet(f"{work}/new")
        new = self.spark.read.schema(new.schema).parquet(f"{work}/new")
        old_day = F.when(F.col("old.event_name").isin(*sv.LIVE_OPERATIONS), _day("old"))
        new_day = F.when(F.col("new.event_name").isin(*sv.LIVE_OPERATIONS), _day("new"))
        won = (
            new.alias("new").join(self._state(new.select(*sv.KEY, "bucket")).alias("old"), _same_key("new", "old"), "left")
            .where(F.col("old.id").isNull() | (sv.order_key("new") > sv.order_key("old")))
            .select("new.*", F.array_compact(F.array(old_day, new_day)).alias("days"))
        )
        won.write.mode("overwrite").parquet(f"{work}/won")
        won = self.spark.read.schema(won.schema).parquet(f"{work}/won")
        days = won.select(F.explode("days")).distinct()
        touched = sorted(r[0] for r in days.collect())

        rows = sv.silver_time_columns(sv.drop_deletes(won), processed_at).select(*sv.SILVER_COLUMNS)
        if touched:
            if path_exists(self.spark, self.silver_root):
                before = self.spark.read.schema(schemas.SILVER).parquet(self.silver_root)
                before = before.where((F.col("year") * 10000 + F.col("month") * 100 + F.col("day")).isin(touched))
                rows = rows.unionByName(before.alias("old").join(won.alias("new"), _same_key("old", "new"), "left_anti"))
            touched = {(day // 10000, day // 100 % 100, day % 100) for day in touched}
            st.write_silver(rows, self.silver_table, self.silver_root, days_touched=touched)
        latest = won.withColumn("increment", F.lit(increment).cast("long")).select(*STATE.fieldNames())
        # Gathered by bucket, so that the number of files doesn't grow with that of the tasks that write.
        (
            latest.hint("rebalance", F.col("bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "increment")
            .parquet(self.state_root)
        )
        return {"days": sorted(touched)}

    def silver(self) -> DataFrame:
        if not path_exists(self.spark, self.silver_root):
            return self.spark.createDataFrame([], schemas.SILVER)
        return st.read_silver(self.spark, self.silver_root)
