"""Archives: exact round trip, revisits and splits of any size."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from downfield.llm.queries import archived_pages
from downfield.llm.warc import read_archives, with_originals, write_archives
from tests.conftest import tables_dir


def expected(pages):
    groups = defaultdict(list)
    for page_id, html in pages:
        groups[(html or "").encode()].append(page_id)
    out = []
    for payload, ids in groups.items():
        first = max(ids)
        for i in ids:
            again = len(payload) >= 1000 and i != first
            out.append((i, len(payload), hashlib.sha1(payload).hexdigest(),
                        "revisit" if again else "response", first if again else None))
    return sorted(out)


def test_tables(spark):
    for name in ("sf0.01", "odd"):
        pages = [tuple(r) for r in spark.read.parquet(tables_dir(name) + "/pages.parquet")
                 .select("page_id", "html").collect()]
        assert sorted(map(tuple, archived_pages(spark, tables_dir(name)).collect())) == expected(pages)


def test_round_trip_through_small_splits(spark):
    """Payloads hold gzip's magic number and header ends, made up to confuse a reader."""
    tricky = "\x1f\x8b\x08 WARC/1.1\r\n\r\n é"
    html = [None, "", tricky, tricky * 200, tricky * 200, "long " * 200_000, "same" * 250, "same" * 250,
            "same" * 249 + "sam", "same" * 249 + "sam"]
    pages = [(i, f"http://x/{i} \r\nA: b", h) for i, h in enumerate(html)]
    df = spark.createDataFrame([(*p, "x") for p in pages],
                               "page_id long, url string, html string, digest string")
    files = write_archives(df)
    for split in (100, 5_000, 1 << 30):
        records = read_archives(files, split_bytes=split)
        assert sorted(map(tuple, with_originals(records).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
            .collect())) == expected([(p, h) for p, _, h in pages])
        kept = {r.page_id: r.payload for r in records.collect() if r.record_type == "response"}
        assert all(bytes(v).decode() == (html[k] or "") for k, v in kept.items())
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_splits_are_read_by_many_tasks(spark):
    """Even one archive is not left to a single task."""
    df = spark.range(2000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                  F.sha2(F.col("id").cast("string"), 512).alias("html")).coalesce(1)
    records = read_archives(write_archives(df), split_bytes=20_000)
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 4 and sum(t["count"] for t in tasks) == 2000


def test_pages_without_id_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, None, "x" * 2000), (4, "u", "x" * 2000), (4, "u", "x" * 2000)],
                               "page_id long, url string, html string")
    rows = with_originals(read_archives(write_archives(df))).collect()
    assert sorted((r.record_type, r.page_id or 0, r.refers_to or 0) for r in rows) == [
        ("response", 4, 0), ("response", 4, 0), ("revisit", 0, 4)]
