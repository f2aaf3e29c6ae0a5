"""Document quality: counted text signals and a calibrated n-gram classifier.

``fit`` trains a logistic regression on hashed word and character n-grams of
labelled documents, then calibrates its score on rows held out from the fit.
``score`` computes the signals and the calibrated probability of every text in
Arrow batches and compares them with fixed thresholds.

The fit uses at most ``sample_rows`` labelled documents of each class, chosen by
a hash of their id, so its memory is bounded at any corpus size. Everything else
covers every document and its whole text.

Null and empty texts have no words and are rejected. Without labels of both
classes there is no classifier and only the counted rules decide. Other input
columns pass through; one that is named like a result column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import Texts, pieces, windows

BUCKET_BITS = 15
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature bucket, and the calibration of the raw score."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -40, 40)))


def _buckets(texts: Texts) -> list[np.ndarray]:
    """Feature buckets of words, of pairs of words and of 4-byte character n-grams, in order of their starts."""
    hashes = texts.word_hashes()
    word, pair = ((h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for h in (hashes, windows(hashes, 2)))
    d = texts.data.astype(np.uint32)
    gram = d[:-3] | d[1:-2] << 8 | d[2:-1] << 16 | d[3:] << 24 if len(d) > 3 else d[:0]
    gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return [word, pair, gram.astype(np.int32) + (1 << BUCKET_BITS)]


def _mean_by_text(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Mean of the values that start ``size`` long features within each text; 0 without any."""
    starts, stops = bounds[:-1], np.maximum(bounds[1:] - size + 1, bounds[:-1])
    # each text is summed by itself, so its neighbours can't change the last bits
    values = np.append(values, np.zeros(size)).astype(np.float64)
    total = np.add.reduceat(values, np.column_stack([starts, stops]).ravel())[::2]
    return np.where(stops > starts, total / np.maximum(stops - starts, 1), 0.0)


def raw_scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Mean weight of a text's words, plus that of its pairs of words and of its character n-grams."""
    word, pair, gram = _buckets(texts)
    return (_mean_by_text(weights[word], texts.first_word, 1) + _mean_by_text(weights[pair], texts.first_word, 2)
            + _mean_by_text(weights[gram], texts.offsets, 4))


def signals(texts: Texts) -> dict[str, np.ndarray]:
    """The counted signals of each text."""
    n = len(texts.offsets) - 1
    begins_char = (texts.data & 0xC0) != 0x80
    out = {"n_words": texts.n_words,
           "word_chars": texts.count(texts.solid & begins_char),
           "n_symbols": texts.count(_SYMBOL[texts.data])}

    # lines: slices between newlines and text ends; only those with a word count
    cuts = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.offsets[:-1], cuts + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data)) if len(starts) else starts
    ends = ends - ((ends > starts) & (texts.data[ends - 1] == 10)) if len(starts) else ends
    words_before = np.searchsorted(texts.starts, [starts, ends])
    worded = words_before[1] > words_before[0]
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    key = texts.slice_hashes(starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    out["n_dup_lines"] = np.bincount(owner[again], minlength=n)

    # three-word windows that occur at least twice in their text
    owner = texts.word_text()
    runs = windows(texts.word_hashes(), 3)
    covered = np.zeros(len(owner), bool)
    if len(runs):
        inside = owner[:-2] == owner[2:]
        key = runs + owner[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        held = np.sort(key[inside])
        twice = np.unique(held[1:][held[1:] == held[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
            hit = inside & (twice[at] == key)
            for k in range(3):
                covered[k:len(hit) + k] |= hit
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=n)
    return out


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch):
            rows = []
            for i in range(part.num_rows):
                texts = Texts(part.column("text").slice(i, 1))
                at, value = [], []
                for b in _buckets(texts):
                    k, c = np.unique(b, return_counts=True)
                    at.append(k)
                    value.append(c / max(len(b), 1))
                rows.append((np.concatenate(at).astype(np.int32).tobytes(),
                             np.concatenate(value).astype(np.float32).tobytes()))
            yield pa.record_batch([part.column("quality"), pa.array([r[0] for r in rows], pa.binary()),
                                   pa.array([r[1] for r in rows], pa.binary())],
                                  names=["quality", "at", "value"])


def _logistic(design, y: np.ndarray, size: int, ridge: float, steps: int) -> np.ndarray:
    """Adaptive gradient descent on the ridge-penalised logistic loss; classes weigh the same."""
    row, at, value = design
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, speed, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        z = np.bincount(row, value * w[at], minlength=len(y))
        error = share * (1 / (1 + np.exp(-np.clip(z, -40, 40))) - y)
        g = np.bincount(at, value * error[row], minlength=size) + ridge * w
        speed = 0.9 * speed + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        w -= 0.5 * (speed / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 1200, ridge: float = 1e-6,
        steps: int = 80) -> QualityModel | None:
    """Train on up to ``sample_rows`` documents of each quality label, or None without both."""
    spread = F.xxhash64("doc_id")
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = (known.where("quality = 1").orderBy(spread, "doc_id").limit(sample_rows)
              .unionByName(known.where("quality = 0").orderBy(spread, "doc_id").limit(sample_rows)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", "text")
            .mapInArrow(_sparse_rows, "quality int, at binary, value binary").toPandas())
    # rows arrive in any order: sort them, so that every run fits the same model
    rows = rows.sort_values(["quality", "at", "value"]).reset_index(drop=True)
    y = rows.quality.to_numpy(np.float64)
    if len(y) < 8 or min(y.sum(), (1 - y).sum()) < 4:
        return None
    held = np.arange(len(y)) % 4 == 3

    def design(mask: np.ndarray):
        part = rows[mask]
        at = [np.frombuffer(x, np.int32) for x in part["at"]]
        return (np.repeat(np.arange(len(at)), [len(x) for x in at]), np.concatenate(at),
                np.concatenate([np.frombuffer(x, np.float32) for x in part["value"]]))

    size = 2 << BUCKET_BITS
    weights = _logistic(design(~held), y[~held], size, ridge, steps)
    row, at, value = design(held)
    z = np.bincount(row, value * weights[at], minlength=int(held.sum()))
    # calibration: a logistic curve through the held-out scores, with softened targets
    up, down = y[held].sum(), (1 - y[held]).sum()
    goal = np.where(y[held] > 0, (up + 1) / (up + 2), 1 / (down + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * z + shift, -40, 40)))
        r, v = p - goal, np.maximum(p * (1 - p), 1e-9)
        hess = np.array([[(v * z * z).sum() + 1e-3, (v * z).sum()], [(v * z).sum(), v.sum() + 1e-3]])
        move = np.linalg.solve(hess, [(r * z).sum() + 1e-3 * (slope - 1), r.sum() + 1e-3 * shift])
        scale = min(1.0, 2.0 / max(np.abs(move).max(), 1e-12))
        slope, shift = slope - scale * move[0], shift - scale * move[1]
    return QualityModel(weights.astype(np.float32), float(slope), float(shift))


def score(docs: DataFrame, model: QualityModel | None, *, min_words: int = 50,
          max_repeat_percent: int = 50, min_probability: float = 0.1) -> DataFrame:
    """Add the signals, ``base_failed``, ``quality_probability`` and ``kept`` to every row."""
    added = (*SIGNALS, "base_failed", "quality_probability", "kept")
    carried = [c for c in docs.columns if c not in added]
    kinds = [T.LongType()] * len(SIGNALS) + [T.BooleanType(), T.DoubleType(), T.BooleanType()]
    schema = T.StructType([docs.schema[c] for c in carried]
                          + [T.StructField(c, k) for c, k in zip(added, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                texts = Texts(part.column("text"))
                s = signals(texts)
                failed = ((s["n_words"] < min_words)
                          | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"]))
                good = (model.probability(raw_scores(texts, model.weights)) if model
                        else np.ones(part.num_rows))
                columns = [pa.array(s[c], pa.int64()) for c in SIGNALS]
                columns += [pa.array(failed), pa.array(good, pa.float64() if model else None),
                            pa.array(~failed & (good >= min_probability))]
                yield pa.record_batch([part.column(c) for c in carried] + columns,
                                      names=[*carried, *added])

    return docs.select(carried).mapInArrow(run, schema)
