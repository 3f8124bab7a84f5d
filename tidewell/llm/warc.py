"""Write pages to WARC archives and read them back.

The output depends on the pages alone: shards are ranges of ``page_id`` whose
borders come from a fixed choice of ids, records are sorted, and headers hold
no clock time or random id. A file is written under a temporary name and
renamed when it is complete. The manifest, a table written last, lists the
files that count; a task that is run again replaces its files by equal ones.

A payload that several pages share is stored once, with the smallest
``page_id``. The others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import saved
from tidewell.session import run_folder, table_path

SHARD_BYTES = 128 << 20
FILE_BYTES = 16 << 20
KEYS_PER_SHARD = 50
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One gzip member with a whole WARC record."""
    lines = [*headers, ("WARC-Block-Digest", f"sha1:{_digest(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = _digest(payload)
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if page_id is not None:
        headers.append(("Page-ID", str(page_id)))
    if refers_to is not None:
        headers += [
            ("WARC-Profile", PROFILE),
            ("WARC-Refers-To", _record_id(refers_to, digest)),
            ("Refers-To-Page-ID", str(refers_to)),
        ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record(headers, http.encode() + (payload if refers_to is None else b""))


class _RollingWriter:
    """Numbered files of one shard; a new one begins once the last has ``file_bytes`` compressed bytes."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str) -> None:
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.path, recursive=True)
        self.shard, self.file_bytes, self.date = shard, file_bytes, date
        self.done: list[tuple[str, int, int]] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.store.open_output_stream(self.temporary), 0, 0
            info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", _record_id(None, self.name)), ("WARC-Date", self.date)]
            head = _record([*info, ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
            self.out.write(head)
            self.size = len(head)
        self.out.write(record)
        self.size += len(record)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.path}/{self.name}")
            self.done.append((self.name, self.records, self.size))
            self.out = None


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    ``folder`` is a path or URI that all executors reach. The manifest has
    ``file``, ``records`` and ``bytes``. A null page counts as empty; a page
    without an id is always a response. Of rows with equal ids and payloads the
    first is the response. Further columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    facts = saved(
        pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes")), "page_digests"
    )
    total, rows = facts.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    shards = 1 + total // shard_bytes
    # A fixed choice of about KEYS_PER_SHARD ids for each shard sets the borders.
    every = max(1, rows // (shards * KEYS_PER_SHARD))
    keys = facts.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").distinct() if shards > 1 else None
    keys = np.sort([r[0] for r in keys.collect() if r[0] is not None]) if shards > 1 else np.zeros(0)
    borders = keys[np.arange(1, shards) * len(keys) // shards] if len(keys) else keys

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.fillna(0), side="right"), dtype="int32")

    first = facts.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = facts.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    # A note on each repeated page travels to its shard and sorts just before it, so pages move once.
    notes = repeats.select("page_id", F.lit(False).alias("page"), F.col("digest").alias("url"), F.lit("").alias("html"), "refers_to")
    rows = pages.select("page_id", F.lit(True).alias("page"), "url", "html", F.lit(None).cast("long").alias("refers_to"))
    rows = rows.unionByName(notes).withColumn("shard", shard_of("page_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, current, known = None, object(), {}
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "page", "url", "html", "refers_to", "shard")]
            for i in range(len(batch)):
                page_id, page, url, html, refers_to, shard = (c[i].as_py() for c in columns)
                if writer is None:
                    writer = _RollingWriter(folder, shard, file_bytes, date)
                if page_id != current:
                    current, known = page_id, {}
                if not page:
                    known[url] = refers_to
                    continue
                payload = html.encode()
                digest = hashlib.sha1(payload).hexdigest()
                writer.add(_page_record(page_id, url, payload, known.get(digest), date))
                if page_id is not None:
                    known.setdefault(digest, page_id)
        if writer is not None:
            writer.close()
            names, counts, sizes = zip(*writer.done) if writer.done else ((), (), ())
            arrays = [pa.array(names, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["file", "records", "bytes"])

    sorted_rows = rows.repartitionById(int(shards), "shard").sortWithinPartitions("page_id", "page", "html", "url")
    return saved(sorted_rows.mapInArrow(write, "file string, records long, bytes long"), "warc_manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of a stream of gzip members."""
    with gzip.GzipFile(fileobj=stream) as plain:
        while line := plain.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            headers = {}
            while (line := plain.readline().decode().rstrip("\r\n")) != "":
                name, _, value = line.partition(": ")
                headers[name.lower()] = value
            block = plain.read(int(headers["content-length"]))
            plain.read(4)
            yield headers, block


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The page records of the files in ``manifest``, with both digests checked.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, unless left out, ``payload`` (null for a
    revisit, whose size is that in its stored HTTP header).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                store, path = fs.FileSystem.from_uri(folder)
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in _records(stream):
                        if headers["warc-block-digest"] != f"sha1:{_digest(block)}":
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        if headers["warc-type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        response = headers["warc-type"] == "response"
                        if response and digest != _digest(payload):
                            raise ValueError(f"damaged payload {headers['warc-record-id']} in {name}")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        ids = [int(headers[k]) if k in headers else None for k in ("page-id", "refers-to-page-id")]
                        row = (ids[0], headers["warc-target-uri"], size, digest, headers["warc-type"], ids[1])
                        rows.append((*row, payload if response else None) if with_payload else row)
                        held += len(payload) * with_payload + 200
                        if held > 8 << 20:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=fields)

    fields = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * with_payload
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    files = manifest.select("file").repartition(max(1, manifest.count()))
    return files.mapInArrow(read, ", ".join(f"{f} {kinds[t]}" for f, t in zip(fields, types)))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared work folder and list its records as read back."""
    folder = run_folder(spark, "warc")
    manifest = write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return read_archives(manifest, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
