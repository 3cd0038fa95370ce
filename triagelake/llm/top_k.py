"""Exact top-k inner products by reading sorted lists only in order.

Vectors lie in bounded shards, each with one list per dimension, sorted by
component.  For a query the lists are read from the end that adds most.  What
has been read of a vector, with the least and the most that the unread lists
can add, bounds its score from below and above.  Bounds end the reading when hardly
any vector outside the best k can still qualify; the scores of those that can are
then completed from the rest of the lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.session import staged

SHARD_ROWS = 2048
QUERY_ROWS = 512


class SortedLists:
    """The components of a shard's vectors by dimension, each with its vectors' places."""

    #: Parts of the lists that are read before the bounds are looked at again.
    DEPTHS = (0.25, 0.5, 0.75, 1.0)

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        order = np.argsort(vectors.T, axis=1, kind="stable")
        values = np.take_along_axis(vectors.T, order, axis=1).astype(np.float64)
        #: Each list from its largest and from its smallest entry on.
        self._places, self._values = np.stack([order[:, ::-1], order]), np.stack([values[:, ::-1], values])
        self._depths = [0, *dict.fromkeys(max(1, round(len(ids) * part)) for part in self.DEPTHS)]
        #: Share of the lists' entries that were read to bound scores, over all queries.
        self.read, self.asked = 0.0, 0

    def best(self, query_id: int, query: np.ndarray, k: int, floor: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` highest (id, score) other than ``query_id``, of those that reach ``floor``; ties go to smaller ids.

        Unread entries add at most what was read last in their lists, and at
        least what stands at their ends.  Once few vectors can still qualify, the
        rest of the lists is read for those alone.
        """
        n, own = len(self.ids), self.ids == query_id
        k = min(k, n - int(own.sum()))
        self.asked += 1
        side = (query < 0).astype(np.intp), np.arange(len(query))
        weights = query.astype(np.float64)[:, None]
        added = self._values[side] * weights
        if not k or added[:, 0].sum() < floor:
            return []
        places, ends = self._places[side], added[:, -1]
        known, unread_most, unread_least = np.zeros(n), np.zeros(n), np.zeros(n)
        for start, depth in pairwise(self._depths):
            read = places[:, start:depth].ravel()
            known += np.bincount(read, added[:, start:depth].ravel(), n)
            last = np.repeat(added[:, depth - 1], depth)
            seen = places[:, :depth].ravel()
            unread_most = added[:, depth - 1].sum() - np.bincount(seen, last, n)
            unread_least = ends.sum() - np.bincount(seen, np.repeat(ends, depth), n)
            upper, lower = known + unread_most, known + unread_least
            lower[own] = -np.inf
            reached = max(floor, np.partition(lower, n - k)[n - k])
            open_ = (upper >= reached) & ~own
            if open_.sum() <= n // 8:
                break
        self.read += depth / n
        rest = places[:, depth:]
        due = open_[rest]
        scores = known + np.bincount(rest[due], added[:, depth:][due], n)
        found = np.flatnonzero(open_ & (scores >= floor))
        return [(int(self.ids[i]), int(scores[i])) for i in found[np.lexsort((self.ids[found], -scores[found]))[:k]]]


def _packed(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """``vectors`` in about equal blocks of ``rows``: ``<name>, ids, values``, and the number of blocks."""
    blocks = max(1, -(-vectors.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        values = np.asarray(table["vector"].combine_chunks().flatten()).astype("<i4")
        return pa.table({name: table[name][:1], "ids": [ids.astype("<i8").tobytes()], "values": [values.tobytes()]})

    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(blocks)).cast("int"))
    return staged(dealt.groupBy(name).applyInArrow(pack, f"{name} int, ids binary, values binary"), name), blocks


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best of each shard for the queries of the block that it is paired with."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[c], "<i8") for c in ("ids", "query_ids"))
                lists = SortedLists(ids, np.frombuffer(pair["values"], "<i4").reshape(len(ids), -1).astype(np.int64))
                asked = np.frombuffer(pair["query_values"], "<i4").reshape(len(query_ids), -1).astype(np.int64)
                floors = dict(zip(pair["floor_ids"] or [], pair["floors"] or [], strict=True))
                found = []
                for query_id, query in zip(query_ids.tolist(), asked, strict=True):
                    found += [(query_id, *x) for x in lists.best(query_id, query, k, floors.get(query_id, -np.inf))]
                if found:
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    columns = ["ids", "values", "query_ids", "query_values", "floor_ids", "floors"]
    return pairs.select(columns).mapInArrow(search, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, itself excepted.

    Both tables have ``vec_id`` (long) and ``vector`` (array of int below 2**24
    in size, all of one length).  Returns ``query_id, rank, vec_id, score``;
    queries without any other vector have no row.

    The first shard gives each query a score that ``k`` vectors reach, and so a
    floor under which the lists of the other shards need not be read.
    """
    shards, _ = _packed(vectors, SHARD_ROWS, "shard")
    asked, blocks = _packed(queries, QUERY_ROWS, "block")
    asked = asked.select("block", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    # Every shard meets every block of queries: the stated queries against all vectors, in blocks.
    met = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    none = [F.lit(None).cast("array<long>").alias(name) for name in ("floor_ids", "floors")]
    first = staged(_searched(met.where("shard = 0").join(asked.select("*", *none), "block").repartition("block"), k), "first-shard")
    floors = first.groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    block = F.pmod(F.xxhash64("query_id", F.lit(7)), F.lit(blocks)).cast("int").alias("block")
    # A block has a bounded number of queries, and as many floors.
    lists = floors.groupBy(block).agg(F.collect_list(F.struct("query_id", "floor")).alias("x"))
    lists = lists.select("block", F.col("x.query_id").alias("floor_ids"), F.col("x.floor").alias("floors"))
    pairs = met.where("shard > 0").join(asked.join(lists, "block", "left"), "block")
    pairs = pairs.repartition(vectors.sparkSession.sparkContext.defaultParallelism * 4, "block", "shard")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.unionByName(_searched(pairs, k)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
