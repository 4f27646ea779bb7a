"""Write web pages as a deterministic set of WARC files, and read them back.

Records are sorted by page and cut into parts by their exact running size, so equal
input gives equal archives, whatever its partitions. A part's task writes its files
under temporary names, starts a new one when the current one has reached its
compressed size, and renames a file when it is complete. The
manifest, written last, lists the files that count; leftovers of failed tasks
are never in it. Headers, lengths and digests are made anew from the payload, and
a payload that is already archived is written as a revisit of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import read_table
from fhirloom.llm.ordering import running_totals
from fhirloom.session import run_dir

ROLL_BYTES = 256 << 20
#: Payload that one part holds at most (or a single page), and parts that are made of less.
PART_BYTES, LEAST_PARTS = 1 << 30, 32
#: Smaller payloads are always written in full.
REVISIT_BYTES = 1000
CRAWL_DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "manifest"
_BATCH = 500


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: object) -> str:
    return "<urn:page:>" if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = CRAWL_DATE) -> bytes:
    """One WARC record as a gzip member of its own, so that readers can start at any record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder (local path, hdfs, s3 or gs address) and the path in it."""
    return fs.FileSystem.from_uri(root)


def _part_starts(sizes: DataFrame) -> np.ndarray:
    """First ``page_id`` of every part but the first; there is one for each ``PART_BYTES`` at most."""
    pages = sizes.where("page_id is not null").groupBy("page_id").agg(F.sum(F.col("size") + 1).alias("size"))
    placed = running_totals(pages, [F.col("page_id")], "size", None, "warc-sizes")
    total = placed.agg(F.sum("size")).first()[0] or 0
    part = F.floor(F.col("before") / F.lit(min(PART_BYTES, total // LEAST_PARTS + 1)))
    starts = placed.groupBy(part.alias("part")).agg(F.min("page_id").alias("start")).toArrow()["start"]
    return np.sort(starts.to_numpy())[1:]


def write_archives(pages: DataFrame, root: str, roll_bytes: int = ROLL_BYTES) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) under ``root``, a new folder, and return it.

    Of rows with equal payloads of at least ``REVISIT_BYTES`` bytes the one with
    the largest ``page_id`` is written in full and the others refer to it; if that
    one comes twice, both are. A null payload is empty; a null address is left
    out. Pages with a null ``page_id`` come first and are always written in full.
    Other columns are not read.
    """
    payload = F.coalesce("html", F.lit(""))
    keys = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    large = keys.where(F.col("size") >= REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    nothing = F.lit(None)
    # Both kinds of row meet in one sort, so that the payloads are shuffled once.
    rows = pages.select("page_id", "url", payload.alias("html"), nothing.cast("string").alias("digest"), nothing.cast("long").alias("refers_to"))
    notes = revisits.select("page_id", nothing.cast("string").alias("url"), nothing.cast("string").alias("html"), "digest", F.col("refers_to").cast("long"))
    starts = pages.sparkSession.sparkContext.broadcast(_part_starts(keys))

    @F.pandas_udf("int")
    def part_of(page_id: pd.Series) -> pd.Series:
        first = pd.Series(np.searchsorted(starts.value, page_id.fillna(0).astype("int64"), side="right"))
        return first.where(page_id.notna().to_numpy(), 0)

    ordered = (
        rows.union(notes)
        .withColumn("part", part_of("page_id"))
        .repartition(len(starts.value) + 1, "part")
        .sortWithinPartitions("part", "page_id", F.col("html").isNotNull(), "html", "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        attempt = TaskContext.get().taskAttemptId()
        out, name, size, count, number, current = None, "", 0, 0, 0, None
        done = []

        def finish() -> None:
            out.close()
            store.move(f"{folder}/{name}.{attempt}.tmp", f"{folder}/{name}")
            done.append((name, count, size))

        notes: dict = {}
        for batch in batches:
            for at in range(0, len(batch), _BATCH):
                for page_id, url, html, digest, target, part in zip(*(c.to_pylist() for c in batch.slice(at, _BATCH).columns)):
                    if html is None:
                        notes = {k: v for k, v in notes.items() if k[0] == page_id}
                        notes[page_id, digest] = target
                        continue
                    data = html.encode()
                    known = (page_id, hashlib.sha1(data).hexdigest()) if notes else None
                    member = record(page_id, url, data, notes.get(known))
                    if part != current:
                        if out is not None:
                            finish()
                        out, number, current = None, 0, part
                    if out is None:
                        name, size, count = f"pages-{part:05d}-{number:04d}.warc.gz", 0, 0
                        out = store.open_output_stream(f"{folder}/{name}.{attempt}.tmp", compression=None)
                    out.write(member)
                    size, count = size + len(member), count + 1
                    if size >= roll_bytes:
                        finish()
                        out, number = None, number + 1
        if out is not None:
            finish()
        columns = list(zip(*done)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["file", "records", "bytes"],
        )

    store, folder = _store(root)
    store.create_dir(folder, recursive=True)
    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{root}/{_MANIFEST}")
    return root


def _members(file) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one at a time."""
    inflate, parts = zlib.decompressobj(31), []
    while block := file.read(1 << 20):
        while block:
            parts.append(inflate.decompress(block))
            block = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse(member: bytes) -> dict:
    """Headers and payload of a record made by ``record``, with its digests checked."""
    head, rest = member.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    if _digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    if fields["WARC-Type"] == "response" and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    length = int(http.rsplit(b"Content-Length: ", 1)[1])
    return fields | {"payload": payload, "payload_bytes": length}


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """A row for each record in the manifest's files: identity, address, type, payload and its full size and digest.

    A revisit's ``payload`` is null; its size and digest are those of the payload it refers to.
    """

    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:") : -1]) if urn and urn != _record_id(None) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )

        def row(found: dict) -> dict:
            full = found["WARC-Type"] == "response"
            return {
                "page_id": number(found["WARC-Record-ID"]),
                "url": found.get("WARC-Target-URI"),
                "record_type": found["WARC-Type"],
                "refers_to": number(found.get("WARC-Refers-To")),
                "payload_bytes": found["payload_bytes"],
                "payload_digest": base64.b32decode(found["WARC-Payload-Digest"][5:]).hex(),
                "payload": found["payload"] if full else None,
            }

        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{folder}/{name}", compression=None) as file:
                    rows = []
                    for member in _members(file):
                        rows.append(row(parse(member)))
                        if len(rows) == _BATCH:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema("file string, records long, bytes long").parquet(f"{root}/{_MANIFEST}").select("file")
    # The list is short, but there is much to read behind each name: every file is a task of its own.
    return files.repartition(max(files.count(), 1), "file").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archive_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    root = write_archives(read_table(spark, sf_dir, "pages"), run_dir(spark, "warc"))
    return read_archives(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
