"""Web pages in WARC archives, written and read in parallel.

``write_archives`` stores each page as one compressed record. Of pages with equal
payloads, the one with the smallest id is a ``response``; the others are ``revisit``
records that refer to it and hold no payload. Pages that repeat an id are told apart
by their payloads.

``read_archives`` cuts each archive into blocks. A task tries every place in its block
that looks like the start of a record and reports the record with the place of its
successor. A payload may hold such a start too, so only the chain that begins at the
file's first byte counts: tasks shorten the chain to one step for each block, pointer
jumping over the steps finds where the true chain enters each block, and the records
that the chain doesn't touch are dropped.

A null page counts as empty, a null url is left out, and a page without an id never
becomes the one that others refer to, unless none has an id.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import stage_path, write_stage

_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20
_RECORD = ("path string, block long, offset long, next long, page_id long, record_type string, "
           "refers_to long, payload_bytes long, payload_digest string")
_KINDS = {"long": pa.int64(), "string": pa.string()}
_ARROW = pa.schema([(c.split()[0], _KINDS[c.split()[1]]) for c in _RECORD.split(", ")])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple | None:
    """(page_id, type, refers_to, payload bytes, payload digest) of an unpacked record, or None."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        return None
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    size = int(fields.get("Content-Length", -1))
    if size < 0 or rest[size:] != b"\r\n\r\n":
        return None
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    number = lambda name: int(v) if (v := fields.get(name, "").rpartition(":")[2].rstrip(">")) else None
    if fields["WARC-Type"] == "response":
        return number("WARC-Record-ID"), "response", None, len(payload), payload_digest(payload)
    n_bytes = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), "revisit", number("WARC-Refers-To"), n_bytes, digest


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write the pages and return the manifest (path, n_bytes), one row for each archive.

    ``folder`` must be one that all executors share; by default it lies under
    ``spark.checkpoint.dir``. Only archives in the manifest count.
    """
    spark = pages.sparkSession
    folder = folder or stage_path(spark)
    payload = F.coalesce("html", F.lit(""))
    # digests travel, not pages; a common payload is counted before the shuffle
    ids = pages.where(F.octet_length(payload) >= min_revisit_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    repeated = (ids.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                .where("n > 1 and refers_to is not null").drop("n"))
    revisits = (ids.join(repeated, "sha1").where("page_id > refers_to")
                .select("page_id", "sha1", "refers_to").distinct())
    marked = (pages.select("page_id", "url", "html", F.sha1(payload).alias("sha1"))
              .join(revisits, ["page_id", "sha1"], "left").drop("sha1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    for r in batch.slice(at, 200).to_pylist():
                        out.write(record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], date))
            size = out.tell()
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())],
                              names=["path", "n_bytes"])

    return write_stage(spark, marked.mapInArrow(run, "path string, n_bytes long"))


def _unpack(source, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at a place, or None if there is none."""
    source.seek(at)
    unpacker, out, read = zlib.decompressobj(31), [], 0
    size = 1 << 14
    while not unpacker.eof:
        data = source.read(size)
        if not data:
            return None
        read += len(data)
        size = _READ
        try:
            out.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if len(out) == 1 and len(out[0]) > 7 and not out[0].startswith(b"WARC/1."):
            return None
    return b"".join(out), at + read - len(unpacker.unused_data)


def read_archives(archives: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Every record of the archives (path, n_bytes), wherever blocks cut them."""
    spark = archives.sparkSession
    blocks = archives.where("n_bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_bytes") - 1) / block_bytes))).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                first, rows = row["block"] * block_bytes, []
                with store.open_input_file(path) as source:
                    source.seek(first)
                    data = source.read(block_bytes + len(_MAGIC) - 1)
                    at = data.find(_MAGIC)
                    while at >= 0:
                        if (found := _unpack(source, first + at)) and (fields := parse(found[0])):
                            rows.append((row["path"], row["block"], first + at, found[1], *fields))
                        at = data.find(_MAGIC, at + 1)
                for i in range(0, len(rows), 10_000):
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows[i:i + 10_000]), _ARROW.types)],
                                          schema=_ARROW)

    n = spark.sparkContext.defaultParallelism * 4
    found = write_stage(spark, blocks.repartition(n, "path", "block").mapInArrow(run, _RECORD))

    def shorten(group: pa.Table) -> pa.Table:
        """For each record of a block, where its chain leaves the block."""
        nexts = dict(zip(group["offset"].to_pylist(), group["next"].to_pylist()))
        leave: dict[int, int] = {}
        for at in sorted(nexts, reverse=True):
            leave[at] = leave.get(nexts[at], nexts[at])
        return pa.table({"path": pa.array([group["path"][0].as_py()] * len(leave)),
                         "offset": pa.array(list(leave), pa.int64()),
                         "next": pa.array(list(leave.values()), pa.int64())})

    links = found.select("path", "block", "offset", "next")
    steps = links.groupBy("path", "block").applyInArrow(shorten, "path string, offset long, next long")
    starts = archives.select("path", F.lit(0).cast("long").alias("offset"))
    steps = write_stage(spark, steps)
    entries = steps.select("path", F.col("next").alias("offset")).union(starts).distinct()
    steps = write_stage(spark, steps.join(entries, ["path", "offset"]))

    # after k rounds a step spans 2^k blocks
    most = archives.select(F.max("n_bytes")).head()[0] or 0
    reached = starts
    for _ in range((-(-most // block_bytes)).bit_length()):
        reached = write_stage(spark, reached.union(
            reached.join(steps, ["path", "offset"]).select("path", F.col("next").alias("offset"))).distinct())
        onward = steps.select("path", F.col("offset").alias("next"), F.col("next").alias("after"))
        steps = write_stage(spark, steps.join(onward, ["path", "next"], "left")
                            .select("path", "offset", F.coalesce("after", "next").alias("next")))

    def follow(group: pa.Table) -> pa.Table:
        """The records of a block on the chain from where it enters."""
        nexts = dict(zip(group["offset"].to_pylist(), group["next"].to_pylist()))
        at, kept = min(group["entry"].to_pylist()), []
        while at in nexts:
            kept.append(at)
            at = nexts[at]
        return pa.table({"path": pa.array([group["path"][0].as_py()] * len(kept), pa.string()),
                         "offset": pa.array(kept, pa.int64())})

    entry = reached.select("path", F.floor(F.col("offset") / block_bytes).alias("block"),
                           F.col("offset").alias("entry"))
    true = links.join(entry, ["path", "block"]).groupBy("path", "block").applyInArrow(
        follow, "path string, offset long")
    return found.join(true, ["path", "offset"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path", "offset")
