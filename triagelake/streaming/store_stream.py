"""The event store fed from a stream, with its keys in streaming state.

Every micro-batch offers candidates for a key; the first one to come is stored for
good, and no later delivery replaces it, even if it was received earlier.  Which
keys are taken is kept in the query's state store, which starts from the keys of
the existing event store.  So a micro-batch costs what it holds itself: neither the
store nor earlier messages are read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from triagelake import schemas
from triagelake.operators.contracts import ContractSet
from triagelake.operators.store import stored_event_row
from triagelake.operators.triage import KEY, storable, store_keys, validated_deliveries
from triagelake.sources.messages import DELIVERY_KEY
from triagelake.sources.tablelog import TableLog
from triagelake.streaming.key_groups import KeyValues, group_of, grouped_keys, key_text
from triagelake.streaming.triage_stream import read_message_stream

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, which the keyed processors need."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


class FirstOfKey(StatefulProcessor):
    """Passes on one row for each ``key``, ever: of those that come first together, the lowest in ``order``."""

    def __init__(self, *order: str):
        self.order = list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = KeyValues(handle, "taken")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        firsts = pd.concat(rows).sort_values(self.order).drop_duplicates("key")
        taken = self.taken.read()
        new = firsts[[name not in taken for name in firsts["key"]]]
        if len(new):
            self.taken.add(dict.fromkeys(new["key"], 1), taken)
            yield new

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        for names in initialState["keys"]:
            self.taken.add(dict.fromkeys(names, 1))

    def close(self) -> None:
        pass


def _first_of_key(rows: DataFrame, key: list[str], order: list[str], taken: DataFrame | None = None) -> DataFrame:
    """The first row to come of each key that is not in ``taken``."""
    keyed = rows.withColumn("key", key_text(*key)).withColumn("group", group_of(F.col("key")))
    initial = None if taken is None else grouped_keys(taken, *key).groupBy("group")
    firsts = keyed.groupBy("group").transformWithStateInPandas(FirstOfKey(*order), keyed.schema, "append", "none", initialState=initial)
    return firsts.select(*rows.columns)


def new_events(stream: DataFrame, contracts: ContractSet, store_faults: DataFrame | None, stored_events: DataFrame) -> DataFrame:
    """Deliveries to store from a stream of messages: the first eligible one of each key that is not stored.

    Eligible is what passes its contract, has an event id and no failed write in
    ``store_faults``.  Rows of one delivery count once; of those that come together, the one
    received first, then the one with the smaller body.
    """
    checked = validated_deliveries(stream, contracts, dedupe=False)
    rows = checked.select(*DELIVERY_KEY, F.unix_micros("received_at").alias("received"), "body", *KEY, "event_type", storable(checked).alias("eligible"))
    eligible = _first_of_key(rows, DELIVERY_KEY, ["received", "body"]).where("eligible")
    if store_faults is not None:
        eligible = eligible.join(store_faults.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_anti").select(*rows.columns)
    return _first_of_key(eligible, KEY, ["received", *DELIVERY_KEY], store_keys(stored_events))


def run_store_stream(
    spark: SparkSession,
    source: str,
    contracts: DataFrame,
    stored_events: DataFrame,
    store_faults: DataFrame | None,
    root: str,
    now: dt.datetime,
    max_files_per_trigger: int | None = None,
) -> TableLog:
    """Store the new events of every file available now, resuming from the checkpoint under ``root``.

    Each micro-batch is written under its own id with overwrite, so one that is
    replayed after a stop writes the same rows again.  Returns the event store.
    """
    root = root.rstrip("/")
    store = TableLog(spark, f"{root}/event_store", schemas.STORED_EVENTS, stored_events)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(stored_event_row(batch.withColumn("outcome", F.lit("stored")), now), batch_id)

    messages = read_message_stream(spark, source, max_files_per_trigger)
    events = new_events(messages, ContractSet.from_registry(contracts), store_faults, stored_events)
    with keyed_state(spark):
        query = (
            events.writeStream.outputMode("append")
            .foreachBatch(write)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return store
