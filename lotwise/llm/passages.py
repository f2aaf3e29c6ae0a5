"""Passages that repeat across documents.

A passage can start anywhere in a paragraph, so paragraphs here slide over the text:
each stretch of ``SLIDE`` starting places is represented by its MinHash, the smallest
hash of the 16-word windows that start there. Equal stretches choose the same window,
so two documents that share more than 50 words in a row share several windows. Each
task groups the windows of one range of hashes and keeps those of two documents or
more; a 64-bit hash of all 16 words confirms them. Overlapping and touching windows
then join into passages, and those of at least ``min_words`` count.

Words compare as they are. Null texts and texts of fewer than 23 words have no
passages. Repeats inside one document alone don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, pieces, windows

SIZE = 16
SLIDE = 8
_LAST = np.uint64(2**64 - 1)


def chosen_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the windows that some stretch chooses."""
    runs = windows(texts.word_hashes(), SIZE)
    n = len(runs) - SLIDE + 1
    if n <= 0:
        return runs[:0], np.zeros(0, np.int64)
    owner = texts.word_text()
    runs[owner[:len(runs)] != owner[SIZE - 1:]] = _LAST
    least = runs[:n].copy()
    for k in range(1, SLIDE):
        np.minimum(least, runs[k:n + k], out=least)
    least[owner[:n] != owner[SLIDE + SIZE - 2:][:n]] = _LAST
    chosen = np.zeros(len(runs), bool)
    for k in range(SLIDE):
        chosen[k:n + k] |= runs[k:n + k] == least
    at = np.flatnonzero(chosen & (runs != _LAST))
    return runs[at], at


def repeated_passages(docs: DataFrame, min_words: int = 37) -> DataFrame:
    """doc_id, first_word, n_words and first_doc of every repeated passage.

    ``first_doc`` is the smallest id of a document that has part of the passage; the
    copy there is the one to keep. A shared passage of 51 words always gives at least
    37 words of windows, hence the default.
    """
    n_parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  docs.sparkSession.sparkContext.defaultParallelism)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 4 << 20):
                texts = Texts(part.column("text"))
                runs, at = chosen_windows(texts)
                row = np.searchsorted(texts.first_word, at, side="right") - 1
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[row].astype(np.int64)
                at = (at - texts.first_word[row]).astype(np.int32)
                to = (runs % np.uint64(n_parts)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(n_parts + 1)).tolist()
                runs, ids, at = runs[order], ids[order], at[order]
                rows = [(p, runs[a:b].tobytes(), ids[a:b].tobytes(), at[a:b].tobytes())
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                          names=["part", "runs", "ids", "at"])

    def match(group: pa.Table) -> pa.Table:
        runs, ids, at = (np.concatenate([np.frombuffer(x, k) for x in group[c].to_pylist()])
                         for c, k in (("runs", np.uint64), ("ids", np.int64), ("at", np.int32)))
        order = np.lexsort((ids, runs))
        runs, ids, at = runs[order], ids[order], at[order]
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        ends = np.append(starts[1:], len(runs))
        several = ids[starts] != ids[ends - 1]
        keep = np.repeat(several, ends - starts)
        return pa.table({"doc_id": ids[keep], "at": at[keep],
                         "first_doc": np.repeat(ids[starts], ends - starts)[keep]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), batch.column("found").to_pylist()):
                start, end, first = -1, -1, doc_id
                for w in [*found, {"at": 1 << 40, "first_doc": doc_id}]:
                    if w["at"] > end:
                        if end - start >= min_words:
                            rows.append((doc_id, start, end - start, first))
                        start, first = w["at"], doc_id
                    end, first = w["at"] + SIZE, min(first, w["first_doc"])
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      names=["doc_id", "first_word", "n_words", "first_doc"])

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(deal, "part int, runs binary, ids binary, at binary")
            .groupBy("part").applyInArrow(match, "doc_id long, at int, first_doc long")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "first_doc"))).alias("found"))
            .mapInArrow(join, "doc_id long, first_word long, n_words long, first_doc long"))
