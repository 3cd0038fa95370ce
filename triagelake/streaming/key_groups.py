"""Streaming state of very many keys, held in groups.

A call from Python to the state store takes far longer than the work on one key.  So keys
are dealt to a fixed number of groups, and a micro-batch makes a few calls for each group
that it touches, however many of its keys it has.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import StringType, StructType

# Fixed, as the state of a running query is stored by group.
GROUPS = 1 << 13
# A group's state is written anew, as one entry, once it has more entries than this.
MAX_ENTRIES = 64
_ENTRY = StructType().add("entry", StringType())


def key_text(*columns: str) -> Column:
    """One text for a key of several columns, different for different keys."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def group_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int")


def grouped_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """The distinct keys of a table as initial state: ``group, keys``, one row for each group."""
    keys = rows.select(key_text(*columns).alias("key"))
    return keys.groupBy(group_of(F.col("key")).alias("group")).agg(F.collect_set("key").alias("keys"))


class KeyValues:
    """A value for each key of the current group, kept as a list of changes of which the last counts."""

    def __init__(self, handle: StatefulProcessorHandle, name: str):
        self._entries = handle.getListState(name, _ENTRY)

    def read(self) -> dict:
        values, self._count = {}, 0
        for (entry,) in self._entries.get():
            values.update(json.loads(entry))
            self._count += 1
        return values

    def add(self, changes: dict, values: dict | None = None) -> None:
        """Put changes on record; ``values``, as read before, lets a long list be written anew."""
        if not changes:
            return
        if values is not None and self._count >= MAX_ENTRIES:
            self._entries.put([(json.dumps(values | changes),)])
        else:
            self._entries.appendValue((json.dumps(changes),))
