"""What every refresh of silver changed, from the whole change history at once.

Silver after a landing day holds, for each key, the latest change landed so far.
So one pass over each key's daily winners shows every row that a refresh made
appear, change, move or disappear, without running the refreshes again.  A key has
at most one row for each landing day there, however often it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions.text import day_from_path
from triagelake.operators.silver import KEY, LIVE_OPERATIONS, order_key


def silver_refresh_history(lines: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per refresh and silver day that it touched, or a row ``none`` for a refresh without effect.

    ``lines`` are the landed raw lines and ``flat`` their flattened changes; a refresh
    takes in one landing day, undated lines last.  Returns ``landing_day, silver_day,
    action, rows_written, rows_changed``: all rows that the day then has, and the keys
    that appeared, changed or disappeared there.
    """
    landing = day_from_path(F.col("path")).alias("landing_day")
    change = F.struct(order_key().alias("order"), "event_name", "client_id", "event_type")
    daily = flat.groupBy(*KEY, landing).agg(F.max(change).alias("change"))
    so_far = Window.partitionBy(*KEY).orderBy(F.col("landing_day").asc_nulls_last())
    states = daily.withColumn("after", F.max("change").over(so_far)).withColumn("before", F.lag("after").over(so_far))

    def day(state: str):
        """The silver day of a live row, in a list that is empty if there is no live row."""
        at = F.to_date(F.timestamp_seconds(F.floor(F.col(f"{state}.order.at") / 1000)))
        live = F.coalesce(F.col(f"{state}.event_name").isin(*LIVE_OPERATIONS), F.lit(False))
        return F.when(live, F.array(at)).otherwise(F.array().cast("array<date>"))

    moved = states.where(~F.col("after").eqNullSafe(F.col("before"))).select("landing_day", day("before").alias("old"), day("after").alias("new"))
    touched = moved.select("landing_day", "old", "new", F.explode(F.array_union("old", "new")).alias("silver_day"))

    def among(days: str):
        """Whether the silver day, which may be null, is in a list of at most one day."""
        return ((F.size(days) > 0) & F.get(days, F.lit(0)).eqNullSafe(F.col("silver_day"))).cast("long")

    per_day = touched.groupBy("landing_day", "silver_day").agg(
        F.count("*").alias("rows_changed"), F.sum(among("new") - among("old")).alias("added")
    )
    until_then = Window.partitionBy("silver_day").orderBy(F.col("landing_day").asc_nulls_last())
    per_day = per_day.withColumn("rows_written", F.sum("added").over(until_then))
    refreshes = lines.select(landing).distinct()
    history = refreshes.alias("r").join(per_day.alias("d"), F.col("r.landing_day").eqNullSafe(F.col("d.landing_day")), "left")
    return history.select(
        "r.landing_day",
        "silver_day",
        F.when(F.col("rows_changed").isNull(), F.lit("none")).when(F.col("rows_written") > 0, F.lit("rewritten")).otherwise(F.lit("cleared")).alias("action"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.coalesce("rows_changed", F.lit(0)).alias("rows_changed"),
    )


def write_refresh_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history with a folder for each landing day; a refresh that is recorded again replaces its rows."""
    rows = history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy("landing_day").parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(path).select(*history.columns)
