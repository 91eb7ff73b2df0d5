import base64
import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from strata.llm.storage import arrow_uri
from strata.llm.warc import fetch_payloads, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, sha1 string"
# Made-up pages; the last column clashes with an internal name.
PAGES = [(1, "http://a/1", "<p>same</p>", "x"), (2, "http://a/2", "<p>same</p>", "x"), (3, None, None, "x"),
         (4, "http://a/\r\nWARC-Type: fake", "", "x"), (5, "http://a/é", "ünï\r\n\r\nWARC/1.1\r\n" * 3, "x"),
         (6, "u", "y" * 400_000, None), (7, "u", "<p>same</p>", "x"), (None, "u", "no id", "x")]


@pytest.mark.parametrize("min_bytes,frame", [(0, 1 << 18), (1, 100), (12, 1 << 18)])
def test_round_trip(spark, scratch, min_bytes, frame):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), scratch + "/w", "2025-01-01T00:00:00Z", min_bytes, frame_bytes=frame)
    got = {r.page_id: r for r in read_archives(index).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        equal = [p[0] for p in PAGES if (p[2] or "") == (html or "") and p[0] is not None] if len(payload) >= min_bytes else []
        first = max(equal, default=page_id)
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
    payloads = {r.page_id: r.payload for r in fetch_payloads(index).collect()}
    assert payloads[5] == PAGES[4][2].encode() and payloads[6] == b"y" * 400_000
    assert (payloads[1] is None) == (got[1].record_type == "revisit")


def test_archives_are_plain_zstandard(spark, scratch):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), scratch + "/w", "2025-01-01T00:00:00Z", frame_bytes=100)
    data = b""
    for path in {r.archive for r in index.collect()}:
        with open(path.removeprefix("file:"), "rb") as f:
            data += zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert data.count(b"WARC/1.1\r\nWARC-Type: re") == len(PAGES)


def test_no_pages(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch + "/w", "2025-01-01T00:00:00Z")).count() == 0


def test_many_tasks_read_one_archive(spark, scratch):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.repeat(F.col("id").cast("string"), 200).alias("html"), F.lit(None).cast("string").alias("url"))
    records = read_archives(write_archives(pages.coalesce(1), scratch, "2025-01-01T00:00:00Z", frame_bytes=4000))
    assert records.select(F.spark_partition_id()).distinct().count() > 4 and records.count() == 300


def test_store_names_of_spark():
    assert arrow_uri("s3a://bucket/a b") == arrow_uri("s3://bucket/a b") == "s3://bucket/a b"
    assert arrow_uri("/mnt/s3a://x") == "/mnt/s3a://x"
