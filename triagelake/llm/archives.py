"""Web archives (WARC) with a two-level index of their captures.

Records are gzip members of their own, so that one can be read without the
rest.  Captures are listed by URL key, the host reversed in front, in sorted
lines cut into compressed blocks; a sparse directory holds only the first and
last key and the place of each block.  A lookup searches the directory by
bisection, reads the few blocks that can hold its keys, and then the records.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.llm.files import NewFile, Ranges
from triagelake.session import staged

BLOCK_LINES = 3000
_PORTS = {"http": 80, "https": 443}
#: Neighbouring records of an archive are read together up to so many bytes.
_READ = 8 << 20
NO_URL = "-"


def url_key(url: str | None) -> str:
    """A URL with its host reversed in front: ``org,example,www)/path?query``.

    Scheme, user, fragment and the scheme's own port are dropped.  Null and
    empty URLs share the key ``-``; what can't be parsed is its own key.
    """
    if not url or not url.strip():
        return NO_URL
    url = re.sub(r"\s+", "%20", url.strip())
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return url
    if not host:
        return url
    port = "" if port in (None, _PORTS.get(parts.scheme)) else f":{port}"
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, original: int | None, captured: str) -> tuple[bytes, str]:
    """A compressed response record, or a revisit of the page ``original`` without the payload."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if url and url.strip():
        fields["WARC-Target-URI"] = re.sub(r"\s+", "%20", url.strip())
    if original is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 6, mtime=0), digest


def _parsed(member: bytes) -> dict:
    """A record's fields; raises ValueError if its payload doesn't have the digest it states."""
    head, body = zlib.decompress(member, 31)[:-4].split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body.split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(fields[name][10:-1]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime, revisit_from_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as archives and their capture index under ``folder``.

    Of pages with equal payloads of ``revisit_from_bytes`` or more, that with
    the largest ``page_id`` is stored and the others refer to it.  Null html is
    an empty payload; rows without a ``page_id`` are left out.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    )
    rows = rows.withColumn("same", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= revisit_from_bytes).groupBy("same").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")
    )
    shared = staged(shared.where("n > 1").select("same", "original"), "shared-payloads")
    captured = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            file = file or NewFile(f"{folder}/archives", ".warc.gz")
            found = []
            for page_id, url, html, original in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "original")), strict=True):
                member, digest = _record(page_id, url, html.encode(), None if original == page_id else original, captured)
                found.append((url_key(url), digest, file.name, file.write(member), len(member)))
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            names = ["key", "digest", "file", "offset", "length"]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)], names)
        if file:
            file.close()

    captures = staged(
        rows.join(shared, "same", "left").select("page_id", "url", "html", "original").mapInArrow(
            write, "key string, digest string, file string, offset long, length long"
        ),
        "captures",
    )
    _write_index(captures, folder)


def _write_index(captures: DataFrame, folder: str) -> None:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, lines, file = [], [], None

        def cut(lines: list[tuple[str, str]]) -> None:
            data = gzip.compress("\n".join(f"{key} {rest}" for key, rest in lines).encode(), 6, mtime=0)
            blocks.append((lines[0][0], lines[-1][0], file.write(data), len(data)))

        for batch in batches:
            file = file or NewFile(f"{folder}/index", ".cdx.gz")
            for row in batch.to_pylist():
                lines.append((row.pop("key"), json.dumps(row)))
            while len(lines) >= BLOCK_LINES:
                cut(lines[:BLOCK_LINES])
                del lines[:BLOCK_LINES]
        if lines:
            cut(lines)
        if file:
            file.close()
            directory = NewFile(f"{folder}/index", ".directory")
            directory.write(json.dumps(blocks).encode())
            directory.close()
            parts = [[file.name], [directory.name], [directory.size], [blocks[0][0]], [blocks[-1][1]]]
            yield pa.record_batch([*map(pa.array, parts)], ["file", "directory", "size", "first", "last"])

    order = ["key", "file", "offset"]
    captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "file string, directory string, size long, first string, last string"
    ).write.parquet(f"{folder}/index-files")


def look_up(urls: DataFrame, folder: str) -> DataFrame:
    """Places of all captures of the URLs in the one column of ``urls``.

    Returns ``file, offset, length`` in the archives under ``folder``; URLs with
    the same key count once.
    """
    spark = urls.sparkSession
    (column,) = urls.columns
    # One row for each index file; a task reads the directories of those that its keys fall in.
    parts = sorted(map(tuple, spark.read.parquet(f"{folder}/index-files").select("last", "first", "file", "directory", "size").collect()))
    lasts = [part[0] for part in parts]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([*{url_key(url) for url in batch[column].to_pylist()}], pa.string())], ["key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, directories = Ranges(f"{folder}/index"), {}

        def places() -> Iterator[tuple[tuple, str]]:
            for batch in batches:
                for key in batch["key"].to_pylist():
                    for _, first, file, directory, size in parts[bisect_left(lasts, key) :]:
                        if first > key:
                            break
                        if file not in directories:
                            directories.clear()
                            directories[file] = [*zip(*json.loads(index.read(directory, 0, size)), strict=True)]
                        starts, ends, offsets, lengths = directories[file]
                        for i in range(bisect_left(ends, key), bisect_right(starts, key)):
                            yield (file, offsets[i], lengths[i]), key

        for (file, offset, length), found in groupby(places(), lambda x: x[0]):
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
            row = [[file], [offset], [length], [[key for _, key in found]]]
            yield pa.record_batch([*map(pa.array, row, kinds)], ["file", "offset", "length", "keys"])
        index.close()

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Ranges(f"{folder}/index")
        for batch in batches:
            for block in batch.to_pylist():
                wanted = set(block["keys"])
                lines = gzip.decompress(index.read(block["file"], block["offset"], block["length"])).decode().split("\n")
                rows = [json.loads(rest) for key, rest in (line.split(" ", 1) for line in lines) if key in wanted]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        index.close()

    wanted = urls.distinct().mapInArrow(keys, "key string").distinct()
    blocks = wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        search, "file string, offset long, length long, keys array<string>"
    )
    # A frequent key's blocks come from one task and are dealt out before they are read.
    return blocks.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(captures, "file string, offset long, length long")


def read_records(places: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at ``places``, checked against their digests.

    Returns ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes`` and ``payload`` (null for revisits, or if not asked for).
    """
    kinds = {
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
        "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
    }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Ranges(f"{folder}/archives")
        for batch in batches:
            names, offsets, lengths = (batch[c].to_pylist() for c in ("file", "offset", "length"))
            at = 0
            while at < len(names):
                to, end = at + 1, offsets[at] + lengths[at]
                while to < len(names) and names[to] == names[at] and offsets[to] == end and end - offsets[at] < _READ:
                    end, to = end + lengths[to], to + 1
                data = archives.read(names[at], offsets[at], end - offsets[at])
                rows = [_parsed(data[o - offsets[at] : o - offsets[at] + n]) for o, n in zip(offsets[at:to], lengths[at:to], strict=True)]
                if not payloads:
                    rows = [row | {"payload": None} for row in rows]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([*kinds.items()]))
                at = to
        archives.close()

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)
