"""Byte-pair encoding of word vocabularies with a pair occurrence index.

Words repeat, so the merges run once on the distinct new words of a piece of a
partition. An index maps each pair of neighbouring symbols to all its positions in
those words. Merge ranks are applied in ascending order; each merge visits only its
own positions and updates the lists of the neighbouring pairs.

The vocabulary is a tokenizers JSON file whose words carry an end mark, with the
normalisation those files state: NFC, white space to one space, lower case.
Decoding joins the token strings with spaces, as the file has no decoder.

Null and empty texts have no ids and decode to an empty text. Special tokens that
occur in a text keep their own ids; none are added.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .words import pieces

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Separators to str.split but not to the vocabulary's patterns.
_CONTROL = re.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Texts to token ids, remembering a bounded number of words."""

    def __init__(self, tokenizer_json: str, remembered: int = 400_000):
        rules = json.loads(tokenizer_json)
        model = rules["model"]
        vocab = model["vocab"]
        self._end = model["end_of_word_suffix"]
        self._symbols = byte_symbols()
        self._first = [vocab[s] for s in self._symbols]
        self._last = [vocab[s + self._end] for s in self._symbols]
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self._merges.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        self._special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._small = newer_capitals(tokenizer_json)
        self._newer = re.compile("[" + "".join(map(chr, self._small)) + "]") if self._small else None
        self._limit = remembered
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words, by merging all of them together."""
        ids, after, before, ends = [], [], [], []
        for w in words:
            data = w.encode()
            start = len(ids)
            ids += [self._first[b] for b in data[:-1]]
            ids.append(self._last[data[-1]])
            after += range(start + 1, len(ids) + 1)
            before += range(start - 1, len(ids) - 1)
            before[start] = after[-1] = -1
            ends.append(start)
        merges, places, active = self._merges, {}, []

        def seen(pair: tuple[int, int], at: int) -> None:
            held = places.get(pair)
            if held is not None:
                held.append(at)
            elif (rule := merges.get(pair)) is not None:
                places[pair] = [at]
                heapq.heappush(active, (rule[0], pair))

        for i, j in enumerate(after):
            if j >= 0:
                seen((ids[i], ids[j]), i)
        while active:
            _, pair = heapq.heappop(active)
            left, right = pair
            made = merges[pair][1]
            at = places.pop(pair)
            at.sort()
            for i in at:
                j = after[i]
                if ids[i] != left or j < 0 or ids[j] != right:
                    continue  # an earlier merge has used one of the two
                ids[i], ids[j] = made, -1
                after[i] = k = after[j]
                if k >= 0:
                    before[k] = i
                    seen((made, ids[k]), i)
                if (h := before[i]) >= 0:
                    seen((ids[h], made), h)
        out = []
        for start, stop in zip(ends, [*ends[1:], len(ids)]):
            out.append([x for x in ids[start:stop] if x >= 0])
        return out

    def _pieces(self, text: str) -> list[str]:
        """Normalised parts between white space."""
        text = unicodedata.normalize("NFC", text)
        if self._newer and self._newer.search(text):
            text = text.translate(self._small)
        # one character at a time, so that a capital sigma has one small form everywhere
        text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        return text.split() if not _CONTROL.search(text) else [p for p in _SPACES.split(text) if p]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        cut: list[list[list[str] | int]] = []
        for t in texts:
            parts = self._cut.split(t or "")
            cut.append([self._special[p] if i % 2 else self._pieces(p) for i, p in enumerate(parts)])
        chunks, words = self._chunks, self._words
        new = {p for c in cut for part in c if isinstance(part, list) for p in part} - chunks.keys()
        split = {p: _WORD.findall(p) for p in new}
        fresh = list({w for ws in split.values() for w in ws} - words.keys())
        for w, ids in zip(fresh, self.encode_words(fresh)):
            words[w] = np.array(ids, "<u4").tobytes()
        for p, ws in split.items():
            chunks[p] = b"".join([words[w] for w in ws])
        out = [b"".join([b"".join(map(chunks.__getitem__, part)) if isinstance(part, list)
                         else part.to_bytes(4, "little") for part in c]) for c in cut]
        for held in (chunks, words):
            if len(held) > self._limit:
                held.clear()
        return out


def newer_capitals(tokenizer_json: str) -> dict[int, str]:
    """Small forms of the capitals that the tokenizer knows and this Python's Unicode tables don't."""
    unknown = [c for c in map(chr, range(0x80, 0x20000)) if unicodedata.category(c) == "Cn"]
    small = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str(" ".join(unknown)).split(" ")
    return {ord(a): b for a, b in zip(unknown, small, strict=True) if a != b}


@lru_cache(1)
def _shared_encoder(tokenizer_json: str) -> PairIndexEncoder:
    return PairIndexEncoder(tokenizer_json)


@lru_cache(1)
def decoder(tokenizer_json: str) -> Callable[[bytes], str]:
    """Function from token ids (unsigned 32-bit bytes) to text; an unknown id raises an error."""
    rules = json.loads(tokenizer_json)
    names = {i: t for t, i in rules["model"]["vocab"].items()}
    names |= {t["id"]: t["content"] for t in rules["added_tokens"]}
    return lambda ids: " ".join(map(names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """Add the column ``ids``: the whole text's token ids as unsigned 32-bit bytes.

    ``decoded`` names a further column for the text that the ids decode to. Input columns
    of these names are replaced; all others pass through.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    added = [T.StructField(ids, T.BinaryType())]
    if decoded:
        added.append(T.StructField(decoded, T.StringType()))
    names = [f.name for f in added]
    carried = [c for c in docs.columns if c not in names]
    source = docs.select(*carried, F.col(text).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, back = _shared_encoder(rules.value), decoder(rules.value)
        for batch in batches:
            for part in pieces(batch, "__text", 2 << 20):
                found = encoder(part.column("__text").to_pylist())
                columns = [*(part.column(c) for c in carried), pa.array(found, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(back, found), pa.string()))
                yield pa.record_batch(columns, names=[*carried, *names])

    return source.mapInArrow(run, T.StructType([*(docs.schema[c] for c in carried), *added]))
