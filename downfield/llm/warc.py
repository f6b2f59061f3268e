"""Web archives (WARC): writing, and reading large files in splits.

Each record is a gzip member of its own, so a file can be entered anywhere: a
task takes a byte range, looks for the gzip magic number, and accepts a
candidate only if it decodes to a WARC header. A record belongs to the range
that its first byte lies in.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import join_checked, stored
from downfield.session import run_dir

MAGIC = b"\x1f\x8b\x08"
LEAST_REVISIT_BYTES = 1000
SPLIT_BYTES = 8 << 20
TASK_BYTES = 128 << 20      # what one task reads of large archives
READ_BYTES = 1 << 16
FILE_BYTES = 256 << 20
BROADCAST_ROWS = 1_000_000
DATE = "1970-01-01T00:00:00Z"

RECORD = ("record_id string, page_id long, record_type string, target_uri string,"
          " payload_bytes long, payload_digest string, refers_to_id string, payload binary")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to
    the shared folder; return the files written (``path``, ``bytes``).

    The payload is the html in UTF-8, empty for null. Of records with equal
    payloads of 1000 bytes or more, that with the largest page_id is a
    response and the others are revisits without a payload. Rows that repeat
    the largest page_id are responses too, as are records whose equals have
    no page_id. Each attempt of a task writes files of its own; only those
    of the attempt that succeeds are listed.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")
                        .alias("payload")).withColumn("digest", F.sha1("payload"))
    groups = stored(
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null").drop("copies"), "equal-payloads")
    rows = join_checked(rows, groups, "digest", "left", groups.count(), BROADCAST_ROWS)
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    rows = rows.select("page_id", "url", "digest", F.when(revisit, F.col("original"))
                       .alias("original"),
                       F.when(~revisit, F.col("payload")).alias("payload"))
    folder = run_dir(pages.sparkSession, "archives")
    return stored(rows.mapInPandas(lambda batches: _write(batches, folder),
                                   "path string, bytes long"), "archive-list")


def _page_uri(page_id) -> str:
    return f"urn:page:{int(page_id)}" if not pd.isna(page_id) else f"urn:uuid:{uuid.uuid4()}"


def _record(page_id, url: str | None, digest: str, original, payload: bytes | None) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload or b"")
    uri = "".join(c if c.isprintable() and c != " " else "%{:02X}".format(ord(c))
                  for c in url or "about:blank")
    fields = [("WARC-Type", "response" if payload is not None else "revisit"),
              ("WARC-Record-ID", f"<{_page_uri(page_id)}>"), ("WARC-Date", DATE),
              ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if payload is None:
        fields += [("WARC-Refers-To", f"<{_page_uri(original)}>"),
                   ("WARC-Profile",
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterable[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, written = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            payload = None if row.payload is None else bytes(row.payload)
            out.write(_record(row.page_id, row.url, row.digest, row.original, payload))
            if out.tell() >= FILE_BYTES:
                written.append((f"{folder}/{name}", out.tell()))
                out.close()
                out = None
    if out is not None:
        written.append((f"{folder}/{name}", out.tell()))
        out.close()
    yield pd.DataFrame(written, columns=["path", "bytes"])


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES,
                  payloads: bool = True) -> DataFrame:
    """Records of the gzipped archives in ``files`` (``path``, ``bytes``).

    Returns record_id, page_id, record_type, target_uri, payload_bytes,
    payload_digest, refers_to_id, payload. Length and digest of a response are
    taken from the payload itself, and a payload that differs from its stated
    digest raises an error. A revisit has the stated digest and no length.
    With ``payloads=False`` the payload column is null.
    """
    splits = (files.select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)),
        F.lit(split_bytes).cast("long"))).alias("start"))
        .withColumn("end", F.least("bytes", F.col("start") + split_bytes)))
    # A row stands for megabytes, so the tasks are counted by bytes, not rows.
    size = files.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    return splits.repartition(tasks).mapInPandas(
        lambda batches: _read(batches, payloads), RECORD)


def _read(batches: Iterable[pd.DataFrame], payloads: bool) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORD.split(", ")]
    for batch in batches:
        for split in batch.itertuples(index=False):
            store, path = fs.FileSystem.from_uri(split.path)
            rows, size = [], 0
            with store.open_input_file(path) as file:
                for record in _members(file, split.start, split.end, split.bytes):
                    row = _parsed(record)
                    size += len(row[-1] or b"")
                    rows.append(row if payloads else (*row[:-1], None))
                    if len(rows) >= 10_000 or payloads and size >= 32 << 20:
                        yield _frame(rows, columns)
                        rows, size = [], 0
            yield _frame(rows, columns)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64",
                                                       "payload_bytes": "Int64"})


def _members(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """Decoded records whose gzip member begins in [start, end)."""
    data = file.read_at(min(size, end + READ_BYTES) - start, start)
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        unpacker, parts, place = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof:
                if place >= len(data):
                    more = file.read_at(min(size - start - len(data), max(READ_BYTES, len(data))),
                                        start + len(data))
                    if not more:
                        break
                    data += more
                chunk = data[place:place + READ_BYTES]
                place += len(chunk)
                parts.append(unpacker.decompress(chunk))
                if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                    break
        except zlib.error:
            parts = []
        if unpacker.eof and parts and parts[0].startswith(b"WARC/1."):
            yield b"".join(parts)
            at = data.find(MAGIC, place - len(unpacker.unused_data))
        else:
            at = data.find(MAGIC, at + 1)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    record_id = fields["WARC-Record-ID"].strip("<>")
    page = record_id.removeprefix("urn:page:")
    page_id = int(page) if page != record_id else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    shared = (record_id, page_id, fields["WARC-Type"], fields["WARC-Target-URI"])
    if fields["WARC-Type"] == "revisit":
        return *shared, None, digest, fields["WARC-Refers-To"].strip("<>"), None
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {record_id} does not match its digest")
    return *shared, len(payload), digest, None, payload


def with_originals(records: DataFrame) -> DataFrame:
    """Give revisits the length of the payload they refer to, and its page
    (``refers_to``)."""
    records = stored(records.drop("payload"), "records")
    wanted = records.where("record_type = 'revisit'").select(
        F.col("refers_to_id").alias("original_id")).distinct()
    originals = (records.where("record_type = 'response'")
                 .join(wanted, F.col("record_id") == F.col("original_id"))
                 .groupBy("original_id", F.col("payload_digest").alias("original_digest"))
                 .agg(F.max("page_id").alias("refers_to"),
                      F.max("payload_bytes").alias("original_bytes")))
    same = (F.col("refers_to_id") == F.col("original_id")) & (
        F.col("payload_digest") == F.col("original_digest"))
    return records.join(originals, same, "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to", "target_uri")
