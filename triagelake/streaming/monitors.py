"""Streaming monitors: running outcome counts per tenant, and rejection windows.

Both equal the batch results, however the messages are split into micro-batches.
Of the rows of one delivery, the one received first counts, and it may come last.
So the monitors work on changes of counts: a better row takes the earlier count back
before it adds its own.

What earlier micro-batches brought is kept in tables with a folder for each batch id, and
a micro-batch joins them for its own deliveries and keys.  It also writes its sums of
changes under its id, and a group's value is the sum over all batches.  A replayed
micro-batch reads only those before it and overwrites its own rows, so nothing is counted twice.

``CountedRow`` and ``KeyOutcomes`` apply the same rules to state in a state store.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StringType, StructType

from triagelake.operators.contracts import ContractSet
from triagelake.operators.triage import KEY, pre_outcomes, store_keys
from triagelake.sources.messages import DELIVERY_KEY
from triagelake.sources.tablelog import path_exists
from triagelake.streaming.key_groups import KeyValues

WINDOW = "5 minutes"
REJECTED = ("unknown_event_type", "contract_violation", "invalid_key", "store_error")
_BODIES = StructType().add("bodies", StringType())


class CountedRow(StatefulProcessor):
    """Changes of counts from the rows of each delivery: +1 for the row that counts, -1 for one it replaces.

    The state holds that row.  Bodies, which decide between rows received at the same time, are
    kept apart and read only where such rows differ.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = KeyValues(handle, "counted")
        self.bodies = handle.getListState("bodies", _BODIES)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        order = ["received", "body", "client_id", "event_id", "outcome"]
        best = {}
        for part in rows:
            for delivery, *row in zip(*(part[name].tolist() for name in ("delivery", *order)), strict=True):
                if delivery not in best or row < best[delivery]:
                    best[delivery] = row
        counted, earlier_bodies = self.counted.read(), None
        changes, bodies, out = {}, {}, []
        for delivery, (received, body, *counts) in best.items():
            digest = hashlib.sha256(body.encode("utf-8", "surrogatepass")).hexdigest()
            old = counted.get(delivery)
            if old and (received > old[0] or (received == old[0] and digest == old[1])):
                continue
            if old and received == old[0]:
                if earlier_bodies is None:
                    earlier_bodies = self._bodies()
                if body > earlier_bodies[delivery]:
                    continue
            changes[delivery], bodies[delivery] = [received, digest, *counts], body
            if old:
                out.append((delivery, old[0], *old[2:], -1))
            out.append((delivery, received, *counts, 1))
        if out:
            self.counted.add(changes, counted)
            self.bodies.appendValue((json.dumps(bodies),))
            yield pd.DataFrame(out, columns=["delivery", "received", "client_id", "event_id", "outcome", "change"])

    def _bodies(self) -> dict:
        """The body of each row that counts: the last one on record."""
        bodies = {}
        for (entry,) in self.bodies.get():
            bodies.update(json.loads(entry))
        return bodies

    def close(self) -> None:
        pass


class KeyOutcomes(StatefulProcessor):
    """Splits a key's storable deliveries into one stored and the rest duplicates, as changes of counts.

    The state holds each key's number of storable deliveries, or null if the event store
    already has the key, whose deliveries are all duplicates.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = KeyValues(handle, "seen")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        counts, storable = Counter(), Counter()
        for part in rows:
            columns = (part[name].tolist() for name in ("key", "client_id", "outcome", "change"))
            for name, client_id, outcome, change in zip(*columns, strict=True):
                if outcome:
                    counts[client_id, outcome] += change
                else:
                    storable[name, client_id] += change
        if storable:
            seen, now = self.seen.read(), {}
            for (name, client_id), change in storable.items():
                before, stored = seen.get(name, 0), 0
                if before is not None:
                    now[name] = before + change
                    stored = (now[name] > 0) - (before > 0)
                counts[client_id, "stored"] += stored
                counts[client_id, "duplicate"] += change - stored
            self.seen.add(now, seen)
        yield pd.DataFrame([(*group, change) for group, change in counts.items()], columns=["client_id", "outcome", "change"])

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        for names in initialState["keys"]:
            self.seen.add(dict.fromkeys(names))

    def close(self) -> None:
        pass


def _kept(rows: DataFrame, spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows into its folder of a table, and return the table up to it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    schema = StructType(rows.schema.fields).add("batch_id", "long")
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") <= batch_id)


def _count_changes(
    spark: SparkSession, batch: DataFrame, batch_id: int, contracts: ContractSet, faults: DataFrame | None, root: str
) -> DataFrame:
    """Changes of the deliveries that count: +1 for a row that counts now, -1 for one that it replaces.

    ``outcome`` is '' where it depends on other deliveries.
    """
    outcome = F.coalesce("pre_outcome", F.lit("")).alias("outcome")
    rows = pre_outcomes(batch, contracts, faults, dedupe=False).select(
        *DELIVERY_KEY, F.struct("received_at", "body", *KEY, outcome).alias("row")
    )
    seen = _kept(rows.groupBy(*DELIVERY_KEY).agg(F.min("row").alias("row")), spark, f"{root}/deliveries", batch_id)
    new, earlier = seen.where(F.col("batch_id") == batch_id), seen.where(F.col("batch_id") < batch_id)
    # Found by key alone and written, as few deliveries come again: bodies then stay out of the shuffles.
    again = earlier.select(*DELIVERY_KEY).join(new.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi").distinct()
    again = _kept(again, spark, f"{root}/repeated", batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")
    before = earlier.join(again, DELIVERY_KEY).groupBy(*DELIVERY_KEY).agg(F.min("row").alias("before"))
    before = _kept(before, spark, f"{root}/replaceable", batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")
    counted = new.join(before, DELIVERY_KEY, "left").where(F.col("before").isNull() | (F.col("row") < F.col("before")))
    both = [F.struct(F.col(c).alias("row"), F.lit(n).cast("long").alias("change")) for c, n in (("row", 1), ("before", -1))]
    changes = counted.select(F.explode(F.array(*both)).alias("c")).where("c.row IS NOT NULL")
    return changes.select("c.row.received_at", *[f"c.row.{c}" for c in KEY], "c.row.outcome", "c.change")


def _run(stream: DataFrame, sums: Callable[[DataFrame, int], DataFrame], root: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        sums(batch, batch_id).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_values(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """Every group's counts: the sums of its changes over all micro-batches, without groups that have no delivery."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(root)
    counts = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]).where(F.col("deliveries") > 0)


def run_rejection_windows(stream: DataFrame, contracts: ContractSet, faults: DataFrame | None, root: str) -> DataFrame:
    """Deliveries, rejections and malformed bodies per tenant and five-minute window."""
    spark = stream.sparkSession

    def sums(batch: DataFrame, batch_id: int) -> DataFrame:
        window = F.window("received_at", WINDOW).alias("w")
        changes = _count_changes(spark, batch, batch_id, contracts, faults, f"{root}/state/windows")
        return changes.groupBy("client_id", window).agg(
            F.sum("change").alias("deliveries"),
            F.sum(F.when(F.col("outcome").isin(*REJECTED), F.col("change")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("outcome") == "malformed_json", F.col("change")).otherwise(0)).alias("malformed"),
        ).select("client_id", F.col("w.start").alias("window_start"), "deliveries", "rejected", "malformed")

    _run(stream, sums, f"{root}/windows", f"{root}/checkpoints/windows")
    return current_values(
        stream.sparkSession, f"{root}/windows", ["client_id", "window_start"],
        "client_id string, window_start timestamp, deliveries bigint, rejected bigint, malformed bigint",
    )


def run_outcome_counts(
    stream: DataFrame, contracts: ContractSet, faults: DataFrame | None, stored_events: DataFrame, root: str
) -> DataFrame:
    """Running deliveries per tenant and outcome, equal to the batch counts.

    Of a key's storable deliveries, exactly one is stored unless the event store had the
    key when the first micro-batch ran.  So of earlier micro-batches, a key needs only their number.
    """
    spark, state = stream.sparkSession, f"{root}/state/outcomes"

    def sums(batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            _kept(store_keys(stored_events).distinct(), spark, f"{state}/stored", 0)
        changes = _count_changes(spark, batch, batch_id, contracts, faults, state)
        # Only storable deliveries are counted by key.
        event_id = F.when(F.col("outcome") == "", F.col("event_id")).alias("event_id")
        by_key = changes.groupBy("client_id", event_id, "outcome").agg(F.sum("change").alias("change"))
        seen = _kept(by_key, spark, f"{state}/keys", batch_id)
        new = seen.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = seen.where((F.col("batch_id") < batch_id) & (F.col("outcome") == "")).select(*KEY, "change", F.lit(False).alias("taken"))
        taken = spark.read.schema(store_keys(stored_events).schema).parquet(f"{state}/stored/batch_id=0")
        known = earlier.unionByName(taken.select(*KEY, F.lit(0).cast("long").alias("change"), F.lit(True).alias("taken")))
        known = known.groupBy(*KEY).agg(F.sum("change").alias("before"), F.max("taken").alias("taken"))
        before = F.coalesce("before", F.lit(0))
        first = (before + F.col("change") > 0).cast("long") - (before > 0).cast("long")
        stored = F.when(F.col("taken"), F.lit(0)).otherwise(first)

        def count(outcome: Column, change: Column) -> Column:
            return F.struct(outcome.alias("outcome"), change.cast("long").alias("deliveries"))

        split = F.array(count(F.lit("stored"), stored), count(F.lit("duplicate"), F.col("change") - stored))
        counts = F.when(F.col("outcome") == "", split).otherwise(F.array(count(F.col("outcome"), F.col("change"))))
        rows = new.join(known, KEY, "left").select("client_id", F.explode(counts).alias("c")).select("client_id", "c.*")
        return rows.groupBy("client_id", "outcome").agg(F.sum("deliveries").alias("deliveries"))

    _run(stream, sums, f"{root}/outcomes", f"{root}/checkpoints/outcomes")
    return outcome_counts_view(stream.sparkSession, root)


def outcome_counts_view(spark: SparkSession, root: str) -> DataFrame:
    """The counts as of the last micro-batch written."""
    return current_values(
        spark, f"{root}/outcomes", ["client_id", "outcome"], "client_id string, outcome string, deliveries bigint"
    )
