"""The prefix trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node.  Its figures tell how many
conversations go through it and how many bytes of text a store or a cache saves
that keeps shared beginnings once.

Conversations are sorted by their turns, so that the members of a node stand
together, and cut into ranges of equal size, a shard for each task.  A shard lays
its conversations out as a matrix of turn ids, padded with zeros, and sorts it.
Going down two neighbouring rows, the first column that differs starts a node,
and so does every later one: the accumulated changes mark where the nodes of each
depth start, and each figure of theirs is one sum or minimum over such a run of
rows.  Nodes that go on in the next shard are put together afterwards; there are
at most two for each depth of a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.session import staged

#: Hexadecimal digits of a turn's digest.
_DIGITS = 32
#: Columns of the matrix that are laid out at once; longer conversations go on in the next ones.
_PANEL = 32
#: Turns of a shard, on average.
_SHARD_TURNS = 2_000_000

_FIGURES = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ", ".join(f"{name} long" for name in _FIGURES)
_NODE_SCHEMA = pa.schema([(name, pa.int64()) for name in _FIGURES] + [(name, pa.string()) for name in ("ends_sha256", "node", "parent")])
_FOUND_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_FIGURES, "parent_conv_id")]
    + [(name, pa.string()) for name in ("ends", "node", "parent")]
    + [("shard", pa.int32())]
)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie, each under its smallest conversation.

    ``conversations`` has ``conv_id`` (long, each once) and ``turns``, an array of
    structs ``role, text`` in order; a null or empty array is a conversation without turns,
    which ends at the root, and a null role or text counts as empty.  An empty table has no trie.

    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``.  Savings are in UTF-8 bytes of text, summed over the
    node and all below it: each node's last text once for every member but one.
    ``ends_sha256`` is the digest of the ids, joined by commas in ascending order,
    of the conversations that end at the node.
    """
    turns = F.transform(
        F.coalesce("turns", F.array()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")).select(
        "conv_id",
        F.array_join(
            F.transform("turns", lambda t: F.substring(F.sha2(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256), 1, _DIGITS)), ""
        ).alias("path"),
        F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes"),
    )
    rows = staged(rows, "paths")
    spark = rows.sparkSession
    n_turns = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // _SHARD_TURNS))
    rows = staged(rows.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    # A range ends at a row of its own, so that only the last one can be without rows:
    # the neighbours of a shard are those with the next numbers.
    ends = staged(rows.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")), "ends")
    beside = ends.select((F.col("shard") + 1).alias("shard"), F.col("last").alias("before"), F.lit(None).cast("string").alias("after")).unionByName(
        ends.select((F.col("shard") - 1).alias("shard"), F.lit(None).cast("string").alias("before"), F.col("first").alias("after"))
    )
    found = staged(
        rows.groupBy("shard").cogroup(beside.groupBy("shard")).applyInArrow(
            _shard_nodes, f"{_NODE}, parent_conv_id long, ends string, node string, parent string, shard int"
        ),
        "nodes",
    )
    whole = found.where("node is null").withColumn("ends_sha256", F.sha2("ends", 256))
    split = staged(
        found.where("node is not null").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(
            _recombined, f"{_NODE}, ends_sha256 string, node string, parent string"
        ),
        "boundary-nodes",
    )
    nodes = whole.drop("ends", "shard").unionByName(split.withColumn("parent_conv_id", F.lit(None).cast("long")))
    parents = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *_FIGURES[2:], "ends_sha256"
    )


def _prefix_keys(path: str) -> list[str]:
    """A digest for each prefix of a path, the empty one first."""
    digest, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, _DIGITS):
        keys.append(digest.hexdigest())
        digest.update(path[at : at + _DIGITS].encode())
    return keys


def _sorted_paths(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, last_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their turns, then ``last_key``, and how many turns each shares with the row before.

    Row i holds ``ids[starts[i] : starts[i] + lengths[i]]``.  The matrix is laid out
    panel by panel, and each panel only for the rows that reach it.
    """
    panels = max(1, -(-int(lengths.max(initial=0)) // _PANEL))

    def padded(rows: np.ndarray, panel: int) -> np.ndarray:
        columns = np.arange(panel * _PANEL, (panel + 1) * _PANEL)
        inside = columns < lengths[rows, None]
        return np.where(inside, ids[np.where(inside, starts[rows, None] + columns, 0)] if len(ids) else 0, 0)

    rank, order = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
    for panel in reversed(range(panels)):
        rows = np.flatnonzero((lengths > panel * _PANEL) | (panel == 0))
        order = rows[np.lexsort((last_key[rows], rank[rows], *padded(rows, panel).T[::-1]))]
        rank[order] = np.arange(1, len(order) + 1)
    shared = np.zeros(len(lengths), np.int64)
    pairs = np.arange(1, len(order))
    for panel in range(panels):
        above, below = padded(order[pairs - 1], panel), padded(order[pairs], panel)
        changed = np.logical_or.accumulate(above != below, axis=1)
        shared[pairs] += (~changed).sum(axis=1)
        pairs = pairs[~changed[:, -1]]
        pairs = pairs[np.minimum(lengths[order[pairs - 1]], lengths[order[pairs]]) > (panel + 1) * _PANEL]
    return order, np.minimum(shared, np.minimum(lengths[order], np.r_[0, lengths[order][:-1]]))


def _shard_nodes(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """The nodes of a shard's conversations; those that neighbours share have keys in ``node``."""
    if not rows.num_rows:
        return _FOUND_SCHEMA.empty_table()
    paths = rows["path"].to_pylist()
    before, after = (next((x for x in beside[c].to_pylist() if x is not None), None) for c in ("before", "after"))
    # The neighbouring rows take part in the comparison, as first and last.
    compared = [*paths, before or "", after or ""]
    lengths = np.array([len(p) // _DIGITS for p in compared])
    _, ids = np.unique(np.frombuffer("".join(compared).encode(), f"S{_DIGITS}"), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    conv = np.array(rows["conv_id"].to_pylist(), np.int64)
    edge = np.iinfo(np.int64)
    order, shared = _sorted_paths(ids + 1, starts, lengths, np.r_[conv, edge.min, edge.max])
    if before is None or after is None:
        # An absent neighbour stands as an empty path at the start; nothing is compared with it.
        kept = np.isin(order, [len(conv)] * (before is None) + [len(conv) + 1] * (after is None), invert=True)
        order, shared = order[kept], shared[kept]
    shared_next = np.r_[shared[1:], -1]
    if before is None:
        shared[0] = -1
    inner = order < len(conv)
    order, shared, shared_next = order[inner], shared[inner], shared_next[inner]

    lengths, conv = lengths[order], conv[order]
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    read = np.r_[0, np.cumsum(sizes)]
    starts = starts[order]
    saved = read[starts + np.maximum(shared, 0)] - read[starts]
    is_leaf = (lengths > shared_next).astype(np.int64)
    first_keys, last_keys = _prefix_keys(paths[order[0]]), _prefix_keys(paths[order[-1]])
    goes_back, goes_on = shared[0], shared_next[-1]

    found: dict[str, list] = {name: [] for name in (*_FIGURES, "parent_conv_id", "ends", "node", "parent")}
    active, parent_of, parents, parent_keys = np.arange(len(conv)), np.zeros(len(conv), np.int64), [None], [None]
    for depth in range(int(lengths.max()) + 1):
        active = active[lengths[active] >= depth]
        new = shared[active] < depth
        new[0] = True
        first = np.flatnonzero(new)
        node = np.cumsum(new) - 1
        lowest = np.minimum.reduceat(conv[active], first)
        members = np.diff(np.r_[first, len(active)])
        above = read[starts[active] + max(depth - 1, 0)] - read[starts[active]]
        keys: list[str | None] = [None] * len(first)
        if active[0] == 0 and goes_back >= depth:
            keys[0] = first_keys[depth]
        if active[-1] == len(conv) - 1 and goes_on >= depth:
            keys[-1] = last_keys[depth]
        ending = lengths[active] == depth
        ends = [""] * len(first)
        at, at_node = conv[active][ending].astype(str), node[ending]
        where = np.flatnonzero(np.diff(np.r_[-1, at_node]))
        for begin, end in zip(where, [*where[1:], len(at)][: len(where)], strict=True):
            ends[at_node[begin]] = ",".join(at[begin:end])
        over = parent_of[active[first]]
        found["conv_id"].append(lowest)
        found["depth"].append(np.full(len(first), depth))
        found["n_convs"].append(members)
        found["n_children"].append(np.add.reduceat(((shared[active] <= depth) & (lengths[active] > depth)).astype(np.int64), first))
        found["n_leaves"].append(np.add.reduceat(is_leaf[active], first))
        found["saved_tokens"].append(np.add.reduceat(np.maximum(saved[active] - above, 0), first))
        found["parent_conv_id"] += [parents[i] if parent_keys[i] is None else None for i in over]
        found["parent"] += [parent_keys[i] for i in over]
        found["ends"] += ends
        found["node"] += keys
        parent_of[active], parents, parent_keys = node, lowest.tolist(), keys
    figures = {name: np.concatenate(found[name]) for name in _FIGURES}
    return pa.table(found | figures | {"shard": [rows["shard"][0].as_py()] * len(figures["depth"])}, _FOUND_SCHEMA)


def _recombined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``node``, from its parts in the order of their shards."""
    names = [*_FIGURES, "ends_sha256", "node", "parent"]
    now: dict | None = None

    def closed(node: dict) -> dict:
        return node | {"ends_sha256": node["ends_sha256"].hexdigest()}

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if now is None or part["node"] != now["node"]:
                done += [closed(now)] if now else []
                now = {name: part.get(name, 0) for name in names} | {"ends_sha256": hashlib.sha256(), "any": False}
            else:
                now["conv_id"] = min(now["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    now[name] += part[name]
            if part["ends"]:
                now["ends_sha256"].update((("," if now["any"] else "") + part["ends"]).encode())
                now["any"] = True
        if done:
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in names} for row in done], _NODE_SCHEMA)
    if now:
        yield pa.RecordBatch.from_pylist([{name: closed(now)[name] for name in names}], _NODE_SCHEMA)


