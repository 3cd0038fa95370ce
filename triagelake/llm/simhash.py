"""Near-duplicate texts by SimHash: fingerprints that differ in few bits.

Fingerprints are compared through blocks of bits: when at most ``d`` bits
differ, all but ``d`` of the blocks are equal, so close fingerprints meet in a
join on such a choice of blocks, where their distance is then verified.  With
eight blocks and two bits, a join key fixes 48 of the 64 bits, which bounds a
key's group to 65,536 fingerprints whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from triagelake.operators.graph import connected_components
from triagelake.session import staged

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are runs of non-blank ASCII characters or anything else, with A-Z in
    lower case.  A bit is set if more than half of the shingles' hashes have
    it.  A text of fewer words is one shingle; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    pieces = map(slice, starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = b"".join(map(xxh64_digest, map(joined.__getitem__, pieces), repeat(SEED)))
    total = len(hashes) // 8
    # Whole bytes are counted by value, so that long texts need no array of single bits.
    columns = np.frombuffer(hashes, np.uint8).reshape(total, 8)
    counts = np.stack([np.bincount(columns[:, i], minlength=256) for i in range(8)]) @ _BITS
    return int(np.packbits(counts * 2 > total).view(">i8")[0])


#: The eight bits of every byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of each row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def close_pairs(values: DataFrame, max_distance: int = 2, blocks: int = 8) -> DataFrame:
    """Pairs of ``values`` (``fingerprint, first``, fingerprints distinct) that differ in few bits.

    Returns ``a, b``: the ``first`` of both.  A pair may come more than once.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_distance):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    )
    keyed = values.select("fingerprint", "first", keys.alias("k")).select("fingerprint", "first", "k.part", "k.bits")
    # Spark sizes rows before they are exploded by the file they come from, and would broadcast
    # many times what it allows for.  So the join is told to sort.
    left, right = keyed.alias("l"), keyed.hint("merge").alias("r")
    return left.join(
        right,
        (F.col("l.part") == F.col("r.part"))
        & (F.col("l.bits") == F.col("r.bits"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_distance),
    ).select(F.col("l.first").alias("a"), F.col("r.first").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, blocks: int = 8) -> DataFrame:
    """Group texts whose fingerprints are linked by at most ``max_distance`` bits.

    Returns ``doc_id, fingerprint, component_id``; the component is the
    smallest ``doc_id`` in reach.  Copies share a fingerprint and are compared
    once.  Rows without a ``doc_id`` get a fingerprint and no component; rows
    that repeat a ``doc_id`` count as one document if their text is the same.
    """
    rows = staged(fingerprints(documents, shingle_words), "fingerprints")
    values = staged(
        rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-values"
    )
    reach = connected_components(close_pairs(values, max_distance, blocks))
    groups = staged(
        values.join(reach, values["first"] == reach["node"], "left").select(
            "fingerprint", F.coalesce("component", "first").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return rows.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document, that with the smallest ``doc_id``, of each group of near copies.

    Columns stay as they are, and so do rows without a ``doc_id``.  Of rows that share
    an id, one stays for each fingerprint.
    """
    found = near_duplicates(documents, **options).where("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
    ids = staged(found.agg(F.min("component_id").alias("component_id"), (F.count("*") > 1).alias("shared")), "near-duplicates")
    gone, shared = ids.where("id != component_id"), ids.where("id = component_id and shared")
    whole = F.struct(*[documents[c] for c in documents.columns]).alias("row")
    rows = documents.select(whole)
    # Texts are shuffled once, and a second time only if ids are shared.
    single = rows.join(gone.unionByName(shared).select("id").hint("merge"), F.col("row.doc_id") == F.col("id"), "left_anti")
    if shared.isEmpty():
        return single.select("row.*")
    several = rows.join(shared.select("id"), F.col("row.doc_id") == F.col("id"), "left_semi")
    several = several.select("row", "row.doc_id", fingerprint_of(options.get("shingle_words", 3))("row.text").alias("fingerprint"))
    return single.unionByName(several.dropDuplicates(["doc_id", "fingerprint"]).select("row")).select("row.*")


def fingerprint_of(shingle_words: int = 3) -> Callable[[str], Column]:
    """A function of a text column that gives each text's fingerprint."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return run
