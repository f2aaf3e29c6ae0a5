"""Benchmark passages inside documents.

Every part of a document that could hold a benchmark item is cut into a window of
that item's length and fingerprinted with SimHash over its weighted five-word
shingles. A multi-index over fingerprint bytes finds all items within the Hamming
radius: two fingerprints at most ``RADIUS`` bits apart have a byte that differs in at
most ``RADIUS // 8`` bits. An item that has enough of its shingles in the document is
compared at each place where one of them puts it, whatever the fingerprints say.

The exact Jaccard similarity then decides, weighted or not, whichever is higher. A
shingle that several items of the benchmark share weighs less; items with the same
words count as one, so listing an item again changes nothing.

Windows start where a document has a shingle of an item. A window without one has
similarity 0, so nothing is lost. The benchmark is held in blocks of a bounded number
of items, with one pass over the documents for each; each pass also holds the shared
shingles of the whole benchmark, 16 bytes for each.

Words are compared in lower case (A to Z). Items of fewer than five words say too
little to prove a leak and are ignored, as are null texts on both sides.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, pieces, windows

SIZE = 5
RADIUS = 23
_BYTES = np.arange(256, dtype=np.uint8)


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several different items have, sorted, and the weight of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                texts = Texts(part.column("text"), lower=True)
                words = texts.word_hashes()
                for a, b in zip(texts.first_word[:-1], texts.first_word[1:]):
                    if b - a >= SIZE:
                        runs = np.unique(windows(words[a:b], SIZE)).view(np.int64)
                        item = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
                        yield pa.record_batch([pa.array(runs), pa.array([item] * len(runs), pa.binary())],
                                              names=["shingle", "item"])

    found = (items.select("text").mapInArrow(run, "shingle long, item binary").distinct()
             .groupBy("shingle").count().where("count > 1").toArrow())
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], 1 / found["count"].to_numpy()[order]


class ItemIndex:
    """Shingles and fingerprints of a block of benchmark items."""

    def __init__(self, item_ids: list, texts: list[str | None], shared: tuple[np.ndarray, np.ndarray]):
        held = Texts(pa.array(texts, pa.string()), lower=True)
        words = held.word_hashes()
        self.ids, self.sizes, self.runs = [], [], []
        for i, (a, b) in enumerate(zip(held.first_word[:-1], held.first_word[1:])):
            if b - a >= SIZE:
                self.ids.append(item_ids[i])
                self.sizes.append(int(b - a))
                self.runs.append(windows(words[a:b], SIZE))
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, runs in enumerate(self.runs):
            for offset, h in enumerate(runs.tolist()):
                self.places[h].append((i, offset))
        self._shared, self._weight = shared
        self._sets = [set(runs.tolist()) for runs in self.runs]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[[h >> 44 for h in self.places]] = True
        self._prints = np.array([self.fingerprint(s) for s in self._sets], np.uint64)
        # by fingerprint byte and value: the items whose byte is near enough
        near = np.bitwise_count(_BYTES[:, None] ^ _BYTES) <= RADIUS // 8
        octets = self._prints.view(np.uint8).reshape(-1, 8)
        self._near = [[np.flatnonzero(near[v][octets[:, k]]) for v in range(256)] for k in range(8)]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self._shared):
            return np.ones(len(shingles))
        at = np.searchsorted(self._shared, shingles).clip(max=len(self._shared) - 1)
        return np.where(self._shared[at] == shingles, self._weight[at], 1.0)

    def similarity(self, window: set[int], item: int) -> float:
        """Jaccard similarity of a window and an item, weighted or not, whichever is higher."""
        both, either = window & self._sets[item], window | self._sets[item]
        mass = [self.weights(np.fromiter(x, np.uint64, len(x))).sum() for x in (both, either)]
        return max(len(both) / len(either), float(mass[0] / mass[1]))

    def fingerprint(self, shingles: set[int]) -> int:
        h = np.array(sorted(shingles), np.uint64)
        weight = self.weights(h)
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
        return int(np.packbits(weight @ (2 * bits - 1) > 0).view(np.uint64)[0])

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the runs that some item has."""
        at = np.flatnonzero(self._maybe[(runs >> np.uint64(44)).astype(np.int64)])
        return np.array([i for i, h in zip(at.tolist(), runs[at].tolist()) if h in self.places], np.int64)

    def leaks(self, runs: np.ndarray, hits: np.ndarray, threshold: float) -> list[tuple]:
        """(item, similarity, first word, words) of the best window of each item in one text."""
        spans: dict[tuple[int, int], set[int]] = defaultdict(set)
        held: dict[int, set[int]] = defaultdict(set)
        for i, h in zip(hits.tolist(), runs[hits].tolist()):
            for item, offset in self.places[h]:
                start = max(0, min(i - offset, len(runs) + SIZE - 1 - self.sizes[item]))
                spans[start, self.sizes[item]].add(item)
                held[item].add(h)
        # fewer of an item's shingles can't reach the threshold unweighted
        enough = {i for i, found in held.items() if len(found) >= threshold * len(self._sets[i]) - 1e-9}
        best: dict[int, tuple] = {}
        for (start, size), items in sorted(spans.items()):
            window = set(runs[start:start + size - SIZE + 1].tolist())
            mark = np.array([self.fingerprint(window)], np.uint64)
            near = np.unique(np.concatenate([self._near[k][v] for k, v in enumerate(mark.view(np.uint8))]))
            near = near[np.bitwise_count(self._prints[near] ^ mark) <= RADIUS]
            for i in sorted((items & enough).union(near.tolist())):
                alike = self.similarity(window, i)
                if alike >= threshold - 1e-9 and alike > best.get(i, (0, 0))[1]:
                    best[i] = (self.ids[i], alike, start, size)
        return [best[i] for i in sorted(best)]


def _blocks(benchmark: DataFrame, block_items: int) -> Iterator[ItemIndex]:
    held = benchmark.select("item_id", "text").where("text is not null")
    n = -(-held.count() // block_items)
    shared = shared_shingles(held)
    for b in range(n):
        rows = held.where(F.pmod(F.xxhash64("text"), F.lit(n)) == b).orderBy("item_id", "text").collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows], shared)


def _scan(part: pa.RecordBatch, index: ItemIndex, threshold: float) -> Iterator[tuple[int, list[tuple]]]:
    """Row number and leaks of the texts that have any."""
    texts = Texts(part.column("text"), lower=True)
    runs = windows(texts.word_hashes(), SIZE)
    hits = index.hits(runs)
    owner = np.searchsorted(texts.first_word, hits, side="right") - 1
    inside = hits + SIZE <= texts.first_word[owner + 1]
    hits, owner = hits[inside], owner[inside]
    for row in np.unique(owner).tolist():
        a, b = texts.first_word[row], texts.first_word[row + 1]
        if found := index.leaks(runs[a:b - SIZE + 1], hits[owner == row] - a, threshold):
            yield row, found


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
               block_items: int = 20_000) -> DataFrame:
    """One row for each document and item it holds: the best window and its similarity."""
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, block_items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch):
                    rows = [(part.column("doc_id")[row].as_py(), *leak)
                            for row, found in _scan(part, shared.value, threshold) for leak in found]
                    if rows:
                        yield pa.record_batch(
                            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(),
                                                                         pa.int64(), pa.int64()))],
                            names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def remove_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                 block_items: int = 20_000) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    for index in _blocks(benchmark, block_items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, _ in _scan(part, shared.value, threshold)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
