"""Token ids in seekable compressed files.

Each file holds the documents of one range of ids in ascending order. Every
document is an independent zstandard frame, followed by two skippable frames: the
document ids, and the seek table of the public seekable format (compressed size,
size and XXH64 checksum of each frame). A reader fetches the tail, then only the
frames it wants. Any zstandard tool can decompress the whole file.

Tasks write under a name of their own and report it; only files in the committed
manifest count, so a repeated or lost task leaves no double or missing documents.

Null texts count as empty, null ids come first, and repeated ids are kept as
separate documents. A checksum that doesn't match raises ``ValueError``.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stage_path, write_stage
from .subwords import shared_encoder
from .words import pieces

_IDS_MAGIC, _TABLE_MAGIC, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_NULL_ID = -(2**63)
_MANIFEST = "part int, path string, n_docs long, n_tokens long, width int"


def write_frames(out, documents: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write documents (id, token bytes as unsigned 32-bit) to an open file; (documents, tokens)."""
    compress = zstandard.ZstdCompressor(level=1, write_checksum=False, write_content_size=True).compress
    ids, table, n_tokens = [], [], 0
    for doc_id, tokens in documents:
        if width == 2:
            tokens = np.frombuffer(tokens, "<u4").astype("<u2").tobytes()
        frame = compress(tokens)
        out.write(frame)
        ids.append(_NULL_ID if doc_id is None else doc_id)
        table.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        n_tokens += len(tokens) // width
    held = struct.pack("<B", width) + np.array(ids, "<i8").tobytes()
    out.write(struct.pack("<II", _IDS_MAGIC, len(held)) + held)
    rows = np.array(table, "<u4").tobytes()
    out.write(struct.pack("<II", _TABLE_MAGIC, len(rows) + 9) + rows
              + struct.pack("<IBI", len(table), _CHECKSUMS, _SEEKABLE))
    return len(ids), n_tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != _SEEKABLE or flags != _CHECKSUMS:
            raise ValueError("not a seekable token file")
        at = size - 9 - 12 * count
        self._table = np.frombuffer(self._read(at, 12 * count), "<u4").reshape(-1, 3)
        held = self._read(at - 8 - 8 * count - 1, 8 * count + 1)
        self.width = held[0]
        self.ids = np.frombuffer(held[1:], "<i8")
        self._starts = np.concatenate([[0], np.cumsum(self._table[:, 0], dtype=np.int64)])

    def _read(self, at: int, n: int) -> bytes:
        self._source.seek(at)
        return self._source.read(n)

    def doc_id(self, i: int) -> int | None:
        return None if self.ids[i] == _NULL_ID else int(self.ids[i])

    def n_tokens(self, i: int) -> int:
        return int(self._table[i, 1]) // self.width

    def tokens(self, i: int) -> np.ndarray:
        """Token ids of the i-th document; only its frame is read."""
        _, size, check = self._table[i].tolist()
        frame = self._read(int(self._starts[i]), int(self._table[i, 0]))
        data = zstandard.ZstdDecompressor().decompress(frame, max_output_size=size) if size else b""
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"document {self.doc_id(i)}: wrong checksum")
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int,
                      folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` and write files in ascending ``doc_id`` order.

    Returns the manifest, one row for each file. ``folder`` must be one that all
    executors share; by default it lies under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    folder = folder or stage_path(spark)
    rules = spark.sparkContext.broadcast(tokenizer_json)
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(rules.value)
        width = encode.width if end_id < 1 << 16 else 4

        def documents():
            for batch in batches:
                for piece in pieces(batch):
                    ids = piece.column("doc_id").to_pylist()
                    for i, tokens in zip(ids, encode(piece.column("text").to_pylist())):
                        yield i, tokens + end

        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{part:05d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_tokens = write_frames(out, documents(), width)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_docs": n_docs,
                                           "n_tokens": n_tokens, "width": width}],
                                         pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_tokens", pa.int64()),
                                                    ("width", pa.int32())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_stage(spark, ordered.mapInArrow(run, _MANIFEST))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start, and its ids as unsigned 32-bit bytes.

    ``start`` counts the ids of all documents before it, over all files in order.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    n = max(manifest.sparkSession.sparkContext.defaultParallelism, manifest.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    held, start, size = TokenFile(source), row["start"], 0
                    rows: list[tuple] = []
                    for i in range(len(held.ids)):
                        tokens = held.tokens(i).tobytes()
                        rows.append((held.doc_id(i), start, tokens))
                        start += len(tokens) // 4
                        size += len(tokens)
                        if size > 4 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    return files.repartition(n, "path").mapInArrow(run, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows)
    return pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                            pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])
