"""Web archives in seekable Zstandard bundles, with repeated payloads stored once."""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import file_size, new_file, open_output, read_range

# Uncompressed bytes after which a frame ends; a larger record fills a frame of its own.
FRAME_BYTES = 1 << 18

# Zstandard's seekable format: a skippable frame that lists the frames before it.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD_ID = "urn:x-page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

INDEX_SCHEMA = "page_id long, archive string, frame int, offset int, length int"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response holding it.

    A revisit keeps the HTTP header block, and with it the payload's length.
    Control characters of the URL are percent-encoded, so that it stays one line.
    """
    http = _HTTP.format(len(payload)).encode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{_RECORD_ID}{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)))
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>")]
        payload = b""
    head += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
             ("Content-Length", str(len(http) + len(payload)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, and where the next one starts.

    A response's digest and length are those of the payload found; a
    difference from its header is an error.
    """
    body = data.index(b"\r\n\r\n", at) + 4
    lines = data[at:body - 4].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at byte {at}")
    head = dict(line.split(": ", 1) for line in lines[1:])
    end = body + int(head["Content-Length"])
    start = data.index(b"\r\n\r\n", body) + 4
    length = int(re.search(rb"Content-Length: (\d+)", data[body:start])[1])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    own_id, other = (head.get(k, "").removeprefix(f"<{_RECORD_ID}").removesuffix(">")
                     for k in ("WARC-Record-ID", "WARC-Refers-To"))
    payload = data[start:end]
    if head["WARC-Type"] == "response" and (len(payload) != length or sha1_base32(payload) != digest):
        raise ValueError(f"the payload of record {own_id} is damaged")
    return {"page_id": int(own_id) if own_id else None, "payload_bytes": length, "payload_digest": digest,
            "record_type": head["WARC-Type"], "refers_to": int(other) if other else None,
            "url": head.get("WARC-Target-URI"), "payload": payload}, end + 4


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer with the compressed and the uncompressed size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(uri: str) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the end of the file."""
    size = file_size(uri)
    count, _, magic = struct.unpack("<IBI", read_range(uri, size - 9, 9))
    if magic != _SEEKABLE:
        raise ValueError(f"{uri} has no seek table")
    body = read_range(uri, size - 9 - 8 * count, 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", body):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(uri: str, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompressobj().decompress(read_range(uri, *place))


def with_originals(pages: DataFrame, id_col: str, payload_col: str, url_col: str, min_bytes: int) -> DataFrame:
    """Pages with the id of the page whose record holds the same payload, or NULL where the page holds its own."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    # Two hashes and the length: SHA-1 alone can be made to collide.
    key = [F.sha1(payload).alias("sha1"), F.xxhash64(payload).alias("hash"), F.octet_length(payload).alias("bytes")]
    large = F.octet_length(payload) >= min_bytes
    repeated = (pages.where(large).select(F.col(id_col).alias("id"), *key).groupBy("sha1", "hash", "bytes")
                .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), *key)
    return rows.join(repeated, ["sha1", "hash", "bytes"], "left").select(
        "page_id", "url", "payload", "sha1",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).cast("long").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0, id_col: str = "page_id",
                   payload_col: str = "html", url_col: str = "url", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write one WARC record per page and return the index: where each page's record lies.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest id gets the response record, and the others get revisit
    records that refer to it.  Each task writes one archive of independent
    Zstandard frames with a seek table at its end.

    The index (``page_id``, ``archive``, ``frame``, and ``offset`` and
    ``length`` in the uncompressed frame) is stored as ``{folder}/index``;
    archives that it does not name are left over from lost tasks.

    NULL payloads count as empty; a NULL URL is left out; a page without an id
    gets a record without one, which never is a revisit's original unless no
    page of the group has an id.  An empty table gives an empty index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, packer = new_file(folder, "pages") + ".warc.zst", zstandard.ZstdCompressor()
        out, frames, held, places, used = None, [], [], [], 0

        def close_frame() -> pa.RecordBatch:
            packed = packer.compress(b"".join(held))
            out.write(packed)
            frames.append((len(packed), used))
            index = pa.record_batch([
                pa.array([p[0] for p in places], pa.int64()), pa.array([archive] * len(places)),
                pa.array([len(frames) - 1] * len(places), pa.int32()), pa.array([p[1] for p in places], pa.int32()),
                pa.array([p[2] for p in places], pa.int32())], ["page_id", "archive", "frame", "offset", "length"])
            held.clear(), places.clear()
            return index

        for batch in batches:
            for part in (batch.slice(at, 64) for at in range(0, batch.num_rows, 64)):
                for row in part.to_pylist():
                    out = out or open_output(archive)
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    data = record(row["page_id"], row["url"], row["payload"].encode(), digest, row["refers_to"], date)
                    if held and used + len(data) > frame_bytes:
                        yield close_frame()
                        used = 0
                    held.append(data)
                    places.append((row["page_id"], used, len(data)))
                    used += len(data)
        if held:
            yield close_frame()
            out.write(seek_table(frames))
            out.close()

    with_originals(pages, id_col, payload_col, url_col, min_bytes).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives that the index names, read frame by frame and checked against its digest.

    Per record: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the
    full payload (also for revisits), ``record_type``, ``refers_to`` and ``url``.

    The frames are dealt over all tasks, however few the archives.  A task
    reads its frames archive by archive, and each seek table once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek = functools.lru_cache(1)(read_seek_table)
        for archive, frame in ((r["archive"], r["frame"]) for b in batches for r in b.to_pylist()):
            data, at, rows = read_frame(archive, seek(archive)[frame]), 0, []
            while at < len(data):
                row, at = parse(data, at)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.select("archive", "frame").repartition(tasks, "archive", "frame").distinct()
    return frames.sortWithinPartitions("archive", "frame").mapInArrow(read, RECORD_SCHEMA)


def fetch_payloads(index: DataFrame) -> DataFrame:
    """The payloads of single records: each index row reads only the frame that holds its record.

    Returns ``page_id`` and ``payload``; a revisit's is NULL, as its response holds it.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seek = functools.lru_cache(16)(read_seek_table)
        for row in (r for b in batches for r in b.to_pylist()):
            data = read_frame(row["archive"], seek(row["archive"])[row["frame"]])
            found, _ = parse(data[row["offset"]:row["offset"] + row["length"]])
            payload = found["payload"] if found["record_type"] == "response" else None
            yield pa.record_batch([pa.array([row["page_id"]], pa.int64()), pa.array([payload], pa.binary())], ["page_id", "payload"])

    return index.mapInArrow(fetch, "page_id long, payload binary")
