"""Token ids in length-delimited binary records, with an index for reads in any order.

A record is framed as

    length of the data   8 bytes, little-endian
    masked CRC-32C of the length   4 bytes
    data
    masked CRC-32C of the data   4 bytes

and its data are the document's id (8 bytes, signed) followed by its token ids,
2 or 4 bytes each.  Documents stand in ascending order of id within a file and
across files; the index says for each of them the file, the place and the
number of token ids before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelake.llm.files import NewFile, Ranges
from triagelake.llm.vocabulary import WordIds, loaded, read_file

#: CRC-32C (Castagnoli), bits reversed.
_POLYNOMIAL = 0x82F63B78
_STRIP = 256
#: Records are read together up to so many bytes.
_READ = 8 << 20


def _table() -> np.ndarray:
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(_POLYNOMIAL), crc >> 1)
    return crc


_TABLE = _table()


def _shift_tables() -> np.ndarray:
    """For each byte of a CRC state, what it becomes after _STRIP zero bytes."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    for _ in range(_STRIP):
        state = _TABLE[state & 0xFF] ^ (state >> 8)
    return state


_SHIFT = _shift_tables()


def masked_crcs(items: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each item, all at once.

    An item is cut from its end into strips of equal length; the strips of all
    items go through the byte table side by side and are then joined.  Every
    item must have four bytes or more, over which the initial state is laid.
    """
    sizes = np.fromiter(map(len, items), np.int64, len(items))
    strips = -(-sizes // _STRIP)
    ends = np.cumsum(strips * _STRIP)
    data = np.zeros(int(ends[-1]) if len(items) else 0, np.uint8)
    joined = np.frombuffer(b"".join(items), np.uint8)
    data[np.arange(len(joined)) + np.repeat(ends - np.cumsum(sizes), sizes)] = joined
    data[((ends - sizes)[:, None] + np.arange(4)).ravel()] ^= 0xFF
    columns = np.ascontiguousarray(data.reshape(-1, _STRIP).T)
    part = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        part = _TABLE[(part ^ column) & 0xFF] ^ (part >> np.uint32(8))
    crc = np.zeros(len(items), np.uint32)
    first = np.cumsum(strips) - strips
    order = np.argsort(-strips, kind="stable")
    for step in range(int(strips.max(initial=0))):
        left = order[: np.searchsorted(-strips[order], -step, "left")]
        old = crc[left]
        moved = _SHIFT[0][old & 0xFF] ^ _SHIFT[1][old >> 8 & 0xFF] ^ _SHIFT[2][old >> 16 & 0xFF] ^ _SHIFT[3][old >> 24]
        crc[left] = moved ^ part[first[left] + step]
    crc ^= np.uint32(0xFFFFFFFF)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def framed(items: list[bytes]) -> list[bytes]:
    """Each item as a record."""
    lengths = [struct.pack("<Q", len(item)) for item in items]
    of_lengths, of_data = masked_crcs(lengths).astype("<u4"), masked_crcs(items).astype("<u4")
    return [b"".join(x) for x in zip(lengths, map(bytes, of_lengths[:, None]), items, map(bytes, of_data[:, None]), strict=True)]


def unframed(records: list[bytes]) -> list[bytes]:
    """The data of whole records; raises ValueError where length or checksum is wrong."""
    items = [record[12:-4] for record in records]
    if items != [] and framed(items) != records:
        raise ValueError("a record is damaged: its length or checksum does not fit")
    return items


def write_token_records(
    documents: DataFrame, tokenizer_path: str, folder: str, end_id: int, width: str = "<u2"
) -> DataFrame:
    """Encode all texts and write them as records under ``folder``; returns the index.

    The tokenizer must be one that drops white space.  ``width`` is the numpy
    type of the stored ids.  Null texts are empty and hold the end id alone;
    rows without a ``doc_id`` are left out, rows that repeat one are all kept.
    The index (``doc_id, start, n_tokens, file, offset, length``) is a table in
    ``folder`` and names the only files that count.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(read_file(tokenizer_path))
    end = np.asarray([end_id], width).tobytes()
    name, bytes_each = ("word ids", tokenizer_path, width), np.dtype(width).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file, before = loaded(name, lambda: WordIds(content.value, width)), None, 0
        for batch in batches:
            file = file or NewFile(f"{folder}/records", ".rec")
            texts = [text.as_py() or "" for text in batch["text"]]
            ids = batch["doc_id"].to_pylist()
            items = [struct.pack("<q", i) + words.ids_of(text) + end for i, text in zip(ids, texts, strict=True)]
            records = framed(items)
            counts = np.asarray([(len(item) - 8) // bytes_each for item in items])
            offsets = file.write(b"".join(records)) + np.cumsum([0, *map(len, records)])
            starts = before + np.cumsum([0, *counts])
            before = int(starts[-1])
            columns = [ids, starts[:-1], counts, [file.name] * len(ids), offsets[:-1], np.diff(offsets)]
            kinds = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 2
            yield pa.record_batch([*map(pa.array, columns, kinds)], ["doc_id", "start", "n_tokens", "file", "offset", "length"])
        if file:
            file.close()

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    written = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "doc_id long, start long, n_tokens long, file string, offset long, length long"
    )
    written.write.parquet(f"{folder}/local-index")
    local = spark.read.schema(written.schema).parquet(f"{folder}/local-index")
    # One row for each file, which a task wrote: their number does not grow with the rows of a task.
    files = local.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("n")).collect()
    files.sort(key=lambda row: (row.first, row.last))
    before = accumulate((row.n for row in files), initial=0)
    bases = spark.createDataFrame([(row.file, n) for row, n in zip(files, before, strict=False)], "file string, base long")
    index = local.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "file", "offset", "length"
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str, width: str = "<u2") -> DataFrame:
    """The documents that rows of the index point to, checked against their checksums.

    Returns ``doc_id, start, ids`` (array of int).
    """

    def run(ids: list[bytes]) -> pa.Array:
        tokens = [np.frombuffer(x, width).astype(np.int32) for x in ids]
        offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens) if tokens else [], pa.int32()))

    return _read(index, folder, run, pa.list_(pa.int32()), "ids array<int>")


def digest_token_records(index: DataFrame, folder: str, width: str = "<u2") -> DataFrame:
    """As read_token_records, with a digest of the ids in their place.

    Returns ``doc_id, start, digest``: ``n_tokens`` and the ``crc32`` of the ids
    as little-endian unsigned 32-bit numbers.
    """

    def run(ids: list[bytes]) -> pa.Array:
        tokens = [np.frombuffer(x, width).astype("<u4") for x in ids]
        return pa.StructArray.from_arrays(
            [pa.array([*map(len, tokens)], pa.int64()), pa.array([*map(zlib.crc32, tokens)], pa.int64())], ["n_tokens", "crc32"]
        )

    return _read(index, folder, run, None, "digest struct<n_tokens: long, crc32: long>")


def _read(index: DataFrame, folder: str, run, kind, column: str) -> DataFrame:
    """Range reads in the order of the files, neighbours together."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Ranges(f"{folder}/records")
        for batch in batches:
            names, offsets, lengths = (batch[c].to_pylist() for c in ("file", "offset", "length"))
            at = 0
            while at < len(names):
                to, end = at + 1, offsets[at] + lengths[at]
                while to < len(names) and names[to] == names[at] and offsets[to] == end and end - offsets[at] < _READ:
                    end, to = end + lengths[to], to + 1
                data = files.read(names[at], offsets[at], end - offsets[at])
                items = unframed([data[o - offsets[at] : o - offsets[at] + n] for o, n in zip(offsets[at:to], lengths[at:to], strict=True)])
                ids = pa.array([struct.unpack_from("<q", item)[0] for item in items], pa.int64())
                yield pa.record_batch([ids, batch["start"][at:to], run([item[8:] for item in items])], ["doc_id", "start", column.split()[0]])
                at = to
        files.close()

    rows = index.select("start", "file", "offset", "length").repartitionByRange("file", "offset")
    return rows.sortWithinPartitions("file", "offset").mapInArrow(read, f"doc_id long, start long, {column}")
