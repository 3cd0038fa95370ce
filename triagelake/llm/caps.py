"""Near-duplicate vectors through spherical caps.

Filters are directions on the sphere; a vector belongs to every filter in whose
cap it lies, that is, whose direction it exceeds by a threshold.  Vectors
with a high cosine share caps with near certainty, others hardly ever.  The
directions are products of small random codebooks, one for each part of the
rotated dimensions, so that a vector's filters are decoded part by part without
scoring all of them.  Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.operators.graph import connected_components
from triagelake.session import staged

#: Vectors of one filter that are compared as one block against another.
BLOCK = 256
SEED = 11


class ProductCode:
    """Filter directions, of which each vector exceeds its own threshold in ``filters``.

    The threshold is the score of the vector's last filter.  One threshold for
    all would leave vectors that lie between the directions with few filters or
    none.  ``codes`` independent rotations have an equal part of the filters.
    """

    def __init__(self, dims: int, vectors: int, filters: int, codes: int = 2, parts: int = 3):
        rng = np.random.default_rng(SEED)
        parts = min(parts, dims)
        self._each = -(-filters // codes)
        # With as many directions as memberships, strangers seldom share a filter.
        self._size = max(8, math.ceil((vectors * filters) ** (1 / parts)))
        self._codes = []
        for _ in range(codes):
            rotation, books = np.linalg.qr(rng.normal(size=(dims, dims)))[0], []
            for columns in np.array_split(np.arange(dims), parts):
                book = rng.normal(size=(self._size, len(columns)))
                books.append((columns, (book / np.linalg.norm(book, axis=1, keepdims=True)).T))
            self._codes.append((rotation, books))

    def decode(self, units: np.ndarray) -> np.ndarray:
        """The filters of each unit vector.

        The best sums over all parts consist of best sums over the first ones,
        so that only those are carried on.
        """
        found = []
        for number, (rotation, books) in enumerate(self._codes):
            rotated = units @ rotation
            sums, codes = np.zeros((len(units), 1)), np.full((len(units), 1), number, np.int64)
            for columns, book in books:
                score, code = _highest(rotated[:, columns] @ book, self._each)
                sums = (sums[:, :, None] + score[:, None, :]).reshape(len(units), -1)
                codes = (codes[:, :, None] * self._size + code[:, None, :]).reshape(len(units), -1)
                sums, at = _highest(sums, self._each)
                codes = np.take_along_axis(codes, at, 1)
            found.append(codes)
        return np.concatenate(found, 1)


def _highest(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each row, and their columns."""
    most = min(most, scores.shape[1])
    at = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    return np.take_along_axis(scores, at, 1), at


def _links(group: list[tuple], code: int, same: bool, least: float) -> Iterator[tuple[int, int, int]]:
    """Links within one block of a filter, or between two.

    A pair that shares several filters is counted in the first of them only.
    Yields for each linked vector its id, the smallest id that it reaches here
    and the number of vectors linked to it, copies included.
    """
    ids, copies, side = (np.array([row[i] for row in group]) for i in (0, 1, 2))
    units = np.frombuffer(b"".join(row[3] for row in group), "<f8").reshape(len(group), -1)
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    if not same:
        near &= side[:, None] != side[None, :]
    if not near.any():
        return
    some = np.flatnonzero(near.any(1))
    near, ids, copies = near[np.ix_(some, some)], ids[some], copies[some]
    earlier = [(c := np.frombuffer(group[i][4], "<i8"))[c < code] for i in some]
    known, column = np.unique(np.concatenate(earlier), return_inverse=True)
    if len(known):
        member = np.zeros((len(some), len(known)), np.float32)
        member[np.repeat(np.arange(len(some)), [*map(len, earlier)]), column] = 1
        near &= member @ member.T == 0
    counts = near @ copies
    reach = ids.copy()
    while True:
        lower = np.minimum(reach, np.where(near, reach[None, :], reach.max()).min(1))
        if (lower == reach).all():
            break
        reach = lower
    yield from ((int(i), int(r), int(n)) for i, r, n in zip(ids, reach, counts, strict=True) if n)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, filters: int = 24) -> DataFrame:
    """Link vectors of equal, non-null ``label`` whose cosine is ``least_cosine`` or more.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of a numeric type)
    and ``label``.  Returns ``vec_id, n_links, component_id``: the vectors
    linked directly, and the smallest id in reach.  Null and zero vectors and
    those with null or non-finite components have no links.  Vectors of
    different lengths are not compared.

    No pair below the threshold is linked; with 24 filters a pair at 0.98 is
    missed less than once in a thousand, closer ones more seldom.  Equal vectors
    are compared once.  A filter's vectors meet in pairs of blocks, which are
    dealt out, so that one crowded cap occupies many tasks.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    fit = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = staged(
        fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    sizes = [row.dims for row in distinct.select(F.size("embedding").alias("dims")).distinct().collect()]
    codes = {dims: ProductCode(dims, distinct.count(), filters) for dims in sizes}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["embedding"].value_lengths())
            values, starts = np.asarray(batch["embedding"].flatten()), np.cumsum(lengths) - lengths
            for dims in np.unique(lengths):
                picked = np.flatnonzero(lengths == dims)
                units = values[starts[picked][:, None] + np.arange(dims)]
                # The largest component first, as squares of very large or small ones don't fit.
                units = units / np.abs(units).max(1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                for at in range(0, len(picked), 256):
                    some = picked[at : at + 256]
                    filters_of = codes[int(dims)].decode(units[at : at + 256])
                    yield pa.record_batch(
                        [
                            batch["first"].take(pa.array(some)),
                            batch["copies"].take(pa.array(some)),
                            pa.array([f"{dims}/{batch['label'][int(i)]}" for i in some]),
                            pa.array([unit.astype("<f8").tobytes() for unit in units[at : at + 256]]),
                            pa.array([*filters_of], pa.list_(pa.int64())),
                        ],
                        ["first", "copies", "kind", "unit", "codes"],
                    )

    decoded = staged(
        distinct.mapInArrow(decode, "first long, copies long, kind string, unit binary, codes array<long>"), "decoded-vectors"
    )
    member = decoded.select("first", "kind", F.explode("codes").alias("code"))
    shared = staged(
        member.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            "kind", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
        ),
        "shared-filters",
    )
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    met = (
        member.join(shared, ["kind", "code"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("first", "kind", "code", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    packed = decoded.select("first", "copies", "unit", "codes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                lists = [np.asarray(codes.values, "<i8").tobytes() for codes in batch["codes"]]
                yield from zip(*(batch[c].to_pylist() for c in ("kind", "code", "low", "high", "first", "copies", "own", "unit")), lists, strict=True)

        found = []
        for (_, code, low, high), group in groupby(rows(), lambda row: row[:4]):
            group = [row[4:] for row in group]
            if len(group) > 1:
                found.extend(_links(group, code, low == high, least_cosine))
            if len(found) > 10_000:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["first", "reach", "n"])
                found = []
        if found:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["first", "reach", "n"])

    place = ["kind", "code", "low", "high"]
    links = staged(
        met.join(packed, "first").repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "first long, reach long, n long"),
        "vector-links",
    )
    reach = connected_components(links.select("first", "reach"))
    counts = links.groupBy("first").agg(F.sum("n").alias("n"))
    groups = staged(
        distinct.join(counts, "first", "left")
        .join(reach, distinct["first"] == reach["node"], "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")),
        "vector-groups",
    )
    linked = fit.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) | F.col("label").isNull() | F.col("vec_id").isNull())
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
