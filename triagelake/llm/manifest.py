"""A Merkle manifest of a dataset: one root digest, and a proof for every record.

Records stand in groups.  The leaves of a group, in order, are hashed in runs of
three, the results again, and so on until one digest is left, the group's
subroot; the subroots, in the order of their groups, lead to the root in the same
way.  Whoever holds the root can check a single record with its proof: the
digests beside its path, level by level.

The trees are built by time-forward processing.  Every digest is a message to its
parent and waits in a priority queue ordered by node label (level, place), so
that a node's children arrive together and just before it is due.  A second sweep
in reverse order hands every node the part of the proof that it shares with its
siblings.  The queue of a block of 3**6 neighbouring leaves is kept in memory;
between blocks the messages wait in Spark's sorted shuffle, which spills to disk.
So no task holds a whole group, however large it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelake.session import staged

ARITY = 3
#: Levels that one task climbs within a block of leaves.
HEIGHT = 6

_PROOF = "before array<string>, after array<string>, subroot string, root string"


def record_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 over a record's values: each with its UTF-8 length before it, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest() -> Column:
    """SHA-256 over all digests of a proof, from the leaf up and from left to right."""
    siblings = F.transform(F.arrays_zip("before", "after"), lambda x: F.concat(x["before"], x["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def folded(leaf: str) -> Column:
    """The root that a leaf digest leads to by the proof of its row."""
    return F.aggregate(
        F.arrays_zip("before", "after"), F.col(leaf), lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256)
    )


def with_proofs(records: DataFrame, group: str, order: str, height: int = HEIGHT) -> DataFrame:
    """Every record with its proof, the subroot of its group and the root.

    ``records`` has a text column ``group`` (null is a group of its own, before
    all others), a column ``order`` and the records' ``leaf`` digests.  Records of
    a group that are equal in ``order`` stand in the order of their digests; repeated
    rows are all leaves.  Adds ``before`` and ``after``, the digests to the left
    and right of the path on each level, ``subroot`` and ``root``; all other columns stay.
    A task climbs ``height`` levels within a block of leaves.
    An empty table has no root and gives no rows.
    """
    label = F.coalesce(F.concat(F.lit("1"), group), F.lit("0"))
    leaves = _placed(staged(records.select(F.struct("*").alias("_row"), label.alias("_tree"), F.col("leaf").alias("_digest")), "leaves"), f"_row.{order}")
    levels = _climbed(leaves, height)
    tops = levels[-1].select(F.col("_tree").alias("_group"), "_digest", F.lit("").alias("_tree"))
    groups = _climbed(_placed(tops, "_group"), height)
    root = groups[-1].select(
        "_tree", "_place", *(F.array().cast("array<string>").alias(c) for c in ("before", "after")),
        F.lit(None).cast("string").alias("subroot"), F.col("_digest").alias("root"),
    )
    by_group = _descended(groups, root, height).select(
        F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_place"), "before", "after", F.col("_digest").alias("subroot"), "root"
    )
    return _descended(levels, by_group, height).select("_row.*", "before", "after", "subroot", "root")


def _placed(nodes: DataFrame, order: str) -> DataFrame:
    """Number the nodes of each ``_tree`` from 0 (``_place``) and count them (``_nodes``).

    Ranges of rows are numbered side by side, then moved by the rows before them,
    so that a large tree is spread over many tasks.
    """
    by = ["_tree", order, "_digest"]
    rows = staged(
        nodes.repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}),
        "ordered",
    )
    ranges = rows.groupBy("_tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    ranges = ranges.select(
        "_tree", "_range",
        (F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("_nodes"),
    )
    placed = rows.join(ranges, ["_tree", "_range"]).withColumn("_place", F.col("_at") + F.col("_shift"))
    return staged(placed.drop("_range", "_at", "_shift"), "placed")


def _climbed(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, then those ``height`` levels above them, and so on up to one node for each tree."""

    def run(block: pa.Table) -> pa.Table:
        top = _levels(*_block(block, height))[-1][0]
        nodes = -(-block["_nodes"][0].as_py() // ARITY**height)
        place = block["_place"][0].as_py() // ARITY**height
        return pa.table({"_tree": block["_tree"][:1], "_place": [place], "_digest": [top], "_nodes": [nodes]})

    levels, most = [nodes], nodes.agg(F.max("_nodes")).first()[0] or 0
    while True:
        below = levels[-1].select("_tree", "_place", "_digest", "_nodes")
        above = below.groupBy("_tree", _block_of("_place", height)).applyInArrow(run, "_tree string, _place long, _digest string, _nodes long")
        levels.append(staged(above, "nodes"))
        most = -(-most // ARITY**height)
        if most <= 1:
            return levels


def _descended(levels: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """The lowest level's nodes with their proofs, from the ``proofs`` of the top nodes."""
    for depth in range(len(levels) - 2, -1, -1):
        nodes = levels[depth]
        carried = [c for c in nodes.columns if c in ("_digest", "_row", "_group")]
        kinds = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in carried)
        below = nodes.groupBy("_tree", _block_of("_place", height)).cogroup(proofs.groupBy("_tree", F.col("_place").alias("_block")))
        proofs = below.applyInArrow(_block_proofs(carried, height), f"_tree string, _place long, {kinds}, {_PROOF}")
        if depth:
            proofs = staged(proofs, "proofs")
    return proofs


def _block_proofs(carried: list[str], height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        top = above.select(["before", "after", "subroot", "root"]).to_pylist()[0]
        before, after = _proofs(_levels(*_block(block, height)), top["before"], top["after"])
        lists = [pa.array(x, pa.list_(pa.string())) for x in (before, after)]
        same = [pa.array([top[c]] * len(before), pa.string()) for c in ("subroot", "root")]
        names = ["_tree", "_place", *carried]
        return pa.table([*(block[c] for c in names), *lists, *same], [*names, "before", "after", "subroot", "root"])

    return run


def _block_of(place: str, height: int) -> Column:
    return F.expr(f"{place} div {ARITY**height}").alias("_block")


def _block(block: pa.Table, height: int) -> tuple[list[str], int]:
    """A block's digests in order, and the levels to climb: all of ``height``, unless it is its whole tree."""
    levels, nodes = 0, block["_nodes"][0].as_py()
    while ARITY**levels < nodes and levels < height:
        levels += 1
    rows = sorted(zip(block["_place"].to_pylist(), block["_digest"].to_pylist(), strict=True))
    return [digest for _, digest in rows], levels


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The digests of all levels, the given ones first: the forward sweep."""
    levels: list[list[str]] = [[] for _ in range(height + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    heapify(queue)
    run: list[str] = []
    while queue:
        level, place, digest = heappop(queue)
        levels[level].append(digest)
        run.append(digest)
        last = not queue or queue[0][0] > level or queue[0][1] // ARITY > place // ARITY
        if level < height and last:
            heappush(queue, (level + 1, place // ARITY, hashlib.sha256("".join(run).encode()).hexdigest()))
        if last:
            run = []
    return levels


def _proofs(levels: list[list[str]], before: list[str], after: list[str]) -> tuple[list[list[str]], list[list[str]]]:
    """The proofs of the lowest level, from that of the top: the reversed sweep."""
    befores, afters = [before], [after]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i - i % ARITY : i - i % ARITY + ARITY] for i in range(len(nodes))]
        befores = [["".join(run[: i % ARITY]), *befores[i // ARITY]] for i, run in enumerate(runs)]
        afters = [["".join(run[i % ARITY + 1 :]), *afters[i // ARITY]] for i, run in enumerate(runs)]
    return befores, afters
