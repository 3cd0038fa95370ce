"""Remove passages that a document has in common with an earlier one.

Equal passages are found with suffix trees over words, one for each group of
suffixes that begin alike, so that no task needs more than its group.

* Texts are kept in blocks in the shared folder, words parted by single blanks.
  Tasks read blocks from there, so that no shuffle moves a whole text.
* Of any 13 words in a row, the five-word sequence with the lowest hash is their
  anchor.  Equal passages have equal anchors, so only suffixes that hold an anchor
  need to be compared: about one word in five has one.
* The anchors are the prefixes by which suffixes are parted.  They are counted
  first.  Those of a single document have no inner nodes and are dropped; those too
  frequent for one task's memory are lengthened to the full 13 words.
* Each group's suffixes travel with the few words around their anchor and are
  sorted.  Neighbours that agree in 13 words or more lie under one deep inner node
  of the group's tree, and the node's smallest document keeps the passage.

Every comparison is of the words themselves; hashes only decide where it happens.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.llm.files import NewFile, Ranges
from triagelake.session import staged, work_root

#: Words that must agree, and those of an anchor.
WORDS, ANCHOR = 13, 5
#: Bytes of text in a block, and blocks that a task of a large corpus reads.
_BLOCK, _BLOCKS = 4 << 20, 32
#: Bytes of text whose anchors are counted together; bytes of passages that are sorted together.
_COUNTED, _SORTED = 128 << 20, 16 << 20
#: Documents that an anchor may have before it is lengthened.
MOST = 20_000
#: Bytes that an anchor's passage takes, roughly.
_PASSAGE = 128

_SLICE = 1 << 20
_rng = np.random.default_rng(13)
_BYTES = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def without_repeats(documents: DataFrame, most: int = MOST) -> DataFrame:
    """Each document without the words of passages that a smaller ``doc_id`` has as well.

    A word goes if it lies in 13 words in a row that also stand, anywhere, in a document
    with a smaller id.  All texts are compared as they came in.  Words are parted by
    ASCII white space and otherwise count as they are.  Rows without an id are left out;
    null texts have no words; rows that share an id never take from each other.

    Returns ``doc_id, n_words, n_removed, text``, the kept words joined by single
    blanks.  ``most`` is the number of documents from which on a frequent beginning is split.
    """
    spark, folder = documents.sparkSession, work_root(documents.sparkSession, "texts")
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = staged(rows.mapInArrow(_storing(folder), "file string, offset long, length long, n_bytes long"), "blocks")
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(n_blocks, partitions), n_blocks // _BLOCKS)

    parts = max(partitions, n_bytes // _COUNTED)
    counted = blocks.repartition(tasks).mapInArrow(_counting(folder, parts), "part int, file string, offset long, anchors binary, counts binary")
    shared = staged(
        counted.groupBy("part").applyInArrow(_sharing(most), "file string, offset long, anchors binary, frequent binary, n long"), "anchors"
    )
    groups = max(partitions, (shared.agg(F.sum("n")).first()[0] or 0) * _PASSAGE // _SORTED)
    per_block = shared.groupBy("file", "offset").agg(
        *(F.collect_list(c).alias(c) for c in ("anchors", "frequent"))
    )
    blocks = staged(blocks.join(per_block, ["file", "offset"], "left"), "blocks")
    passages = blocks.repartition(tasks).mapInArrow(_cutting(folder, groups), "group int, file string, offset long, docs binary, texts binary")
    found = staged(passages.groupBy("group").applyInArrow(_group_repeats, "group int, file string, offset long, repeated binary"), "repeats")
    per_block = found.groupBy("file", "offset").agg(F.collect_list("group").alias("group"), F.collect_list("repeated").alias("repeated"))
    blocks = staged(blocks.join(per_block, ["file", "offset"], "left"), "blocks")
    return blocks.repartition(tasks).mapInArrow(_keeping(folder, groups), "doc_id long, n_words long, n_removed long, text string")


class Block(NamedTuple):
    """A block's documents and words; every word is followed by one separator."""

    doc_ids: np.ndarray
    text: bytes
    begins: np.ndarray
    ends: np.ndarray
    #: For each word, the place of its document.
    doc: np.ndarray


def _storing(folder: str) -> Callable:
    """Write texts in blocks; returns where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, ids, texts, size = None, [], [], 0

        def stored() -> pa.RecordBatch:
            block = pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.large_binary())})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(block)
            data = sink.getvalue().to_pybytes()
            return pa.record_batch({"file": [file.name], "offset": [file.write(data)], "length": [len(data)], "n_bytes": [size]})

        for batch in batches:
            file = file or NewFile(folder, ".texts")
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(b" ".join((text or b"").split()) + b"\n")
                size += len(texts[-1])
                if size >= _BLOCK:
                    yield stored()
                    ids, texts, size = [], [], 0
        if ids:
            yield stored()
        if file:
            file.close()

    return run


def _blocks(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    files = Ranges(folder)
    for batch in batches:
        for row in batch.to_pylist():
            batch = pa.ipc.open_stream(files.read(row["file"], row["offset"], row["length"])).read_next_batch()
            yield row, _parsed(batch["doc_id"].to_numpy(), b"".join(batch["text"].to_pylist()))
    files.close()


def _parsed(doc_ids: np.ndarray, text: bytes) -> Block:
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    begins = np.r_[0, ends[:-1] + 1]
    doc = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    words = ends > begins
    return Block(doc_ids, text, begins[words], ends[words], doc[words])


def _word_hashes(block: Block) -> np.ndarray:
    """A hash of each word, from slices of the text that end with a word."""
    data = np.frombuffer(block.text, np.uint8)
    hashes, at = np.zeros(len(block.begins), np.uint64), 0
    while at < len(hashes):
        to = max(at + 1, int(np.searchsorted(block.ends, block.begins[at] + _SLICE)))
        first, sizes = block.begins[at:to], block.ends[at:to] - block.begins[at:to]
        starts = np.cumsum(sizes) - sizes
        within = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
        powers = np.cumprod(np.full(int(sizes.max()), _STEP))
        hashes[at:to] = np.add.reduceat(_BYTES[data[np.repeat(first, sizes) + within]] * powers[within], starts)
        at = to
    return _mixed(hashes)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _anchored(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, last window, hash of the anchor."""
    n = len(block.begins) - WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = _word_hashes(block)
    grams = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for at in range(ANCHOR):
        grams = grams * _STEP + words[at : at + len(grams)]
    grams = _mixed(grams)
    lowest, where = grams[:n].copy(), np.arange(n)
    for at in range(1, WORDS - ANCHOR + 1):
        other = grams[at : at + n]
        lower = other < lowest
        lowest[lower] = other[lower]
        where[lower] = np.flatnonzero(lower) + at
    inside = np.flatnonzero(block.doc[:n] == block.doc[WORDS - 1 :])
    new = np.r_[True, (np.diff(where[inside]) != 0) | (np.diff(block.doc[inside]) != 0)][: len(inside)]
    first = np.flatnonzero(new)
    return inside[first], inside[np.r_[first[1:], len(inside)][: len(first)] - 1], lowest[inside[first]]


def _counting(folder: str, parts: int) -> Callable:
    """Each block's anchors, each with the number of its documents there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(folder, batches):
            first, _, anchors = _anchored(block)
            order = np.lexsort((block.doc[first], anchors))
            anchors, docs = anchors[order], block.doc[first][order]
            new = np.r_[True, anchors[1:] != anchors[:-1]][: len(anchors)]
            other = new | np.r_[True, docs[1:] != docs[:-1]][: len(anchors)]
            counts = np.add.reduceat(other.astype(np.uint32), np.flatnonzero(new)) if len(anchors) else np.zeros(0, np.uint32)
            anchors = anchors[new]
            part = (anchors % np.uint64(parts)).astype(np.int32)
            yield _packed(row, "part", part, {"anchors": anchors, "counts": counts.astype("<u4")})

    return run


def _packed(row: dict, key: str, keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each key of a block, with the bytes of its values."""
    order = np.argsort(keys, kind="stable")
    names, first = np.unique(keys[order], return_index=True)
    places = [*zip(first, [*first[1:], len(order)][: len(first)], strict=True)]
    packed = {c: pa.array([values[order[a:b]].tobytes() for a, b in places], pa.binary()) for c, values in columns.items()}
    n = len(names)
    return pa.record_batch(
        {key: pa.array(names, pa.int32()), "file": pa.array([row["file"]] * n, pa.string()), "offset": pa.array([row["offset"]] * n, pa.int64())} | packed
    )


def _sharing(most: int) -> Callable:
    """Tell each block which of its anchors two documents or more have, and which more than ``most``."""

    def run(part: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(x, np.uint64) for x in part["anchors"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, "<u4") for x in part["counts"].to_pylist()]).astype(np.int64)
        _, anchor = np.unique(np.concatenate(blocks), return_inverse=True)
        total = np.bincount(anchor, counts)[anchor]
        ends = np.cumsum([len(x) for x in blocks])
        shared, frequent, n = [], [], []
        for anchors, end in zip(blocks, ends, strict=True):
            own = slice(end - len(anchors), end)
            shared.append(anchors[total[own] > 1].tobytes())
            frequent.append(anchors[total[own] > most].tobytes())
            n.append(int(counts[own][total[own] > 1].sum()))
        return pa.table({"file": part["file"], "offset": part["offset"], "anchors": pa.array(shared, pa.binary()), "frequent": pa.array(frequent, pa.binary()), "n": n})

    return run


class Passages(NamedTuple):
    """A block's distinct passages around shared anchors, and where they stand."""

    texts: list[bytes]
    docs: np.ndarray
    groups: np.ndarray
    #: For each place: its passage, first window and number of windows.
    passage: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def _passages(row: dict, block: Block, groups: int) -> Passages:
    shared, frequent = (np.sort(np.frombuffer(b"".join(row[c] or []), np.uint64)) for c in ("anchors", "frequent"))
    first, last, anchors = _anchored(block)
    known = np.isin(anchors, shared)
    first, last, anchors = first[known], last[known], anchors[known]
    windows = last - first + 1
    # Windows of a frequent anchor go alone, by all of their words.
    split = np.isin(anchors, frequent)
    times = np.where(split, windows, 1)
    step = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    first, windows, split, anchors = np.repeat(first, times) + step, np.repeat(np.where(split, 1, windows), times), np.repeat(split, times), np.repeat(anchors, times)

    seen: dict[bytes, int] = {}
    begins, ends = block.begins[first].tolist(), block.ends[first + windows + WORDS - 2].tolist()
    passage = np.fromiter((seen.setdefault(block.text[a:b], len(seen)) for a, b in zip(begins, ends, strict=True)), np.int64, len(begins))
    texts = list(seen)
    docs = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(docs, passage, block.doc_ids[block.doc[first]])
    group = np.zeros(len(texts), np.int32)
    group[passage] = (anchors % np.uint64(groups)).astype(np.int32)
    alone = np.unique(passage[split])
    group[alone] = [zlib.crc32(texts[i]) % groups for i in alone]
    return Passages(texts, docs, group, passage, first, windows)


def _cutting(folder: str, groups: int) -> Callable:
    """Send each block's passages to the groups of their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(folder, batches):
            found = _passages(row, block, groups)
            order = np.argsort(found.groups, kind="stable")
            names, first = np.unique(found.groups[order], return_index=True)
            packed = _packed(row, "group", found.groups, {"docs": found.docs})
            texts = [b"\n".join([found.texts[i] for i in order[a:b]]) for a, b in zip(first, [*first[1:], len(order)][: len(names)], strict=True)]
            yield packed.append_column("texts", pa.array(texts, pa.binary()))

    return run


def _group_repeats(group: pa.Table) -> pa.Table:
    """For each passage of a group, the windows that a smaller document has: bit i for its window i."""
    texts = group["texts"].to_pylist()
    docs = [np.frombuffer(x, np.int64) for x in group["docs"].to_pylist()]
    repeated = _tree_repeats(b"\n".join(texts), np.concatenate(docs))
    ends = np.cumsum([len(x) for x in docs])
    bits = [repeated[end - len(x) : end].tobytes() for x, end in zip(docs, ends, strict=True)]
    return pa.table({"group": group["group"], "file": group["file"], "offset": group["offset"], "repeated": pa.array(bits, pa.binary())})


def _tree_repeats(passages: bytes, docs: np.ndarray) -> np.ndarray:
    """The suffix tree of some passages (one a line), down to the depth that counts.

    The tree is held as its suffixes in order: those that agree with their
    neighbour in WORDS words lie under the same inner node of at least that depth.
    """
    sizes = np.fromiter((line.count(b" ") + 1 for line in passages.split(b"\n")), np.int64, len(docs))
    symbols: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(symbols.__getitem__, passages.split()), np.int64, int(sizes.sum()))
    windows = sizes - WORDS + 1
    first = np.cumsum(windows) - windows
    within = np.arange(int(windows.sum())) - np.repeat(first, windows)
    suffixes = np.repeat(np.cumsum(sizes) - sizes, windows) + within
    # As many words as fit make up one sort key.
    bits = max(1, len(symbols).bit_length())
    keys = []
    for at in range(0, WORDS, 63 // bits):
        key = np.zeros(len(suffixes), np.int64)
        for word in range(at, min(at + 63 // bits, WORDS)):
            key = key << bits | words[suffixes + word]
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.r_[True, np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])]
    doc = np.repeat(docs, windows)
    lowest = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = np.zeros(len(order), np.uint16)
    repeated[order] = lowest < doc[order]
    return np.bitwise_or.reduceat(repeated << within.astype(np.uint16), first)


def _keeping(folder: str, groups: int) -> Callable:
    """The words that no repeated window covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(folder, batches):
            found = _passages(row, block, groups)
            repeated = np.zeros(len(found.texts), np.uint16)
            order = np.argsort(found.groups, kind="stable")
            for group, bits in zip(row["group"] or [], row["repeated"] or [], strict=True):
                a, b = np.searchsorted(found.groups[order], [group, group + 1])
                repeated[order[a:b]] = np.frombuffer(bits, np.uint16)
            # Later documents of the block have the whole passage from its first one.
            later = block.doc_ids[block.doc[found.first]] > found.docs[found.passage]
            bits = np.where(later, np.uint16((1 << (WORDS - ANCHOR + 1)) - 1), repeated[found.passage])
            change = np.zeros(len(block.begins) + 1, np.int64)
            for window in range(WORDS - ANCHOR + 1):
                starts = found.first[(found.windows > window) & (bits >> np.uint16(window) & 1 == 1)] + window
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WORDS, -1)
            kept = np.cumsum(change[:-1]) == 0
            n_docs = len(block.doc_ids)
            n_words, n_kept = np.bincount(block.doc, minlength=n_docs), np.bincount(block.doc[kept], minlength=n_docs)
            yield pa.record_batch(
                {"doc_id": block.doc_ids, "n_words": n_words, "n_removed": n_words - n_kept, "text": pa.array(_texts(block, kept, n_kept), pa.string())}
            )

    return run


def _texts(block: Block, kept: np.ndarray, n_kept: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by single blanks."""
    texts = []
    words = np.cumsum(n_kept)
    begins, ends = block.begins[kept], block.ends[kept]
    # Kept neighbours are copied together.
    gaps = np.r_[True, begins[1:] != ends[:-1] + 1][: len(begins)]
    gaps[(words - n_kept)[n_kept > 0]] = True
    first = np.flatnonzero(gaps)
    last = np.r_[first[1:], len(begins)][: len(first)] - 1
    pieces = [block.text[a:b] for a, b in zip(begins[first].tolist(), ends[last].tolist(), strict=True)]
    for a, b in zip(np.searchsorted(first, words - n_kept).tolist(), np.searchsorted(first, words).tolist(), strict=True):
        texts.append(b" ".join(pieces[a:b]))
    return texts
