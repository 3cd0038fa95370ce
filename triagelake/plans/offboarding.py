"""Erase a departing tenant from every layer: event store, dead letters, raw changes and silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake import schemas
from triagelake.operators import changes as ch
from triagelake.operators import silver as sv
from triagelake.sources import silver_table as st

LAYERS = ("event_store", "dead_letters", "raw_zone", "silver")


def _dead_letter_tenant() -> Column:
    """The tenant attribute of a dead letter, also where it was sent as binary."""
    value = F.try_element_at("attributes", F.lit("client_id"))
    return F.coalesce(value["string_value"], F.decode(value["binary_value"], "UTF-8"))


def _owner() -> Column:
    """A raw record's tenant: that of its images, else what its id has before ``#event_id``."""
    ending = F.concat(F.lit("#"), F.col("event_id"))
    from_id = F.when(F.col("id").endswith(ending), F.expr("left(id, length(id) - length(event_id) - 1)"))
    return F.coalesce(ch.record_tenant(), from_id)


def owned_records(lines: DataFrame, client_id: str) -> DataFrame:
    """Every record of the raw lines, with ``gone`` true for the tenant's.

    Records that can't be parsed or have no key are the tenant's if they mention its id.
    """
    mentioned = F.col("record").contains(F.lit(client_id))
    gone = F.when(F.col("error_type").isNotNull(), mentioned).otherwise(_owner() == F.lit(client_id))
    return ch.parsed_changes(lines).withColumn("gone", F.coalesce(gone, F.lit(False)))


def remaining_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The raw lines without the records that are ``gone``.

    Other records of a shared line stay as they are and in order; lines without a
    record of the tenant aren't touched, and lines left without any record go.
    """
    place = ["path", "line_no"]
    # Found by place alone, so that only the texts of these lines are gathered.
    touched = records.where("gone").select(*place).distinct()
    cut = records.where(~F.col("gone")).join(touched, place, "left_semi").groupBy(*place).agg(
        F.sort_array(F.collect_list(F.struct("seq", "record"))).alias("kept")
    )
    rest = cut.select(*place, F.array_join("kept.record", "").alias("value"))
    return lines.join(touched, place, "left_anti").select(*place, "value").unionByName(rest)


def offboard(
    spark: SparkSession,
    client_id: str,
    stored_events: DataFrame,
    dead_letters: DataFrame,
    lines: DataFrame,
    silver_root: str,
    silver_table: str,
    out_root: str,
) -> DataFrame:
    """Write all layers without one tenant's data; returns ``layer, removed, kept`` in rows.

    The event store, the dead letters and the raw lines are written anew under
    ``out_root/<layer>``.  Silver, which must have been built from ``lines``, is changed in
    place: days that held the tenant's rows are rewritten, those left empty go, and
    the registered table follows.  The raw zone counts in records.
    """
    if not client_id:
        raise ValueError("a tenant to remove must have an id")
    root, counts = out_root.rstrip("/"), {}

    def counted(layer: str, rows: DataFrame) -> DataFrame:
        """The layer with its rows marked, written once and read by all that follows."""
        path = f"{root}/work/{layer}"
        rows.write.mode("overwrite").parquet(path)
        marked = spark.read.schema(rows.schema).parquet(path)
        counts[layer] = marked.agg(F.count_if("gone"), F.count_if(~F.col("gone"))).first()
        return marked

    for layer, rows, owner in (
        ("event_store", stored_events, F.col("client_id")), ("dead_letters", dead_letters, _dead_letter_tenant())
    ):
        marked = rows.withColumn("gone", F.coalesce(owner == F.lit(client_id), F.lit(False)))
        counted(layer, marked).where(~F.col("gone")).drop("gone").write.mode("overwrite").parquet(f"{root}/{layer}")

    records = counted("raw_zone", owned_records(lines, client_id))
    remaining_lines(lines, records).write.mode("overwrite").parquet(f"{root}/raw_zone")

    flat = ch.change_flatten(records.withColumn("record", F.col("gone").cast("string"))).withColumnRenamed("record", "gone")
    winners = sv.latest_state(flat, "gone").where((F.col("gone") == "true") & F.col("event_name").isin(*sv.LIVE_OPERATIONS))
    silver = spark.read.schema(schemas.SILVER).parquet(silver_root).alias("row")
    same = (F.col("row.id") == F.col("own.id")) & F.col("row.event_id").eqNullSafe(F.col("own.event_id"))
    marked = counted("silver", silver.join(winners.select(*sv.KEY, F.lit(True).alias("own_row")).alias("own"), same, "left").select(
        "row.*", F.coalesce("own_row", F.lit(False)).alias("gone")
    ))
    days = marked.where("gone").select(*st.PARTITIONS).distinct()
    touched = {tuple(day) for day in days.collect()}
    if touched:
        left = marked.where(~F.col("gone")).drop("gone").join(days, st.PARTITIONS, "left_semi")
        st.write_silver(left.select(*sv.SILVER_COLUMNS), silver_table, silver_root, days_touched=touched)
    return spark.createDataFrame([(layer, *counts[layer]) for layer in LAYERS], "layer string, removed long, kept long")
