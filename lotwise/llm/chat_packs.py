"""Training sequences in which conversations share their common first turns.

A turn is formatted as ``<|im_start|>role``, a newline, the text and ``<|im_end|>``. The two
marks are tokens of their own, with the first two ids after the vocabulary. Text can't
forge them: a ``<|`` in it gets a backslash before its bar, which reading takes away.

Conversations are sorted by their turns, so those that start alike follow each other.
Each sequence holds a prefix tree of neighbouring conversations: every distinct turn is
emitted once, parents before children, depth first. As a turn may stand far behind the
turns it continues, it says which tokens of its ancestors it attends to, as intervals,
and position ids count along the conversation instead of along the sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .conversations import with_key
from .subwords import shared_encoder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
INTERVAL = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
PACK = pa.schema([
    ("ids", pa.binary()),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("position", pa.int32()),
                                  ("loss", INTERVAL), ("attends", pa.list_(INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
])
_SPAN = "struct<start: int, stop: int>"
PACK_DDL = (f"ids binary, turns array<struct<start: int, stop: int, position: int, loss: {_SPAN}, "
            f"attends: array<{_SPAN}>>>, conversations array<struct<conv_id: long, last_turn: int>>")
READ_DDL = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
_TOGETHER = 500


def escape(text: str) -> str:
    """The text without any ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Pack:
    """One sequence under construction: a prefix tree whose turns are emitted as they come."""

    def __init__(self):
        self.size = 0
        self.ids: list[bytes] = []
        self.turns: list[dict] = []
        self.members: list[dict] = []
        self.below: dict[tuple[int, bytes], int] = {}

    def add(self, conv_id: int, turns: list[tuple[bytes, int, bool]]) -> None:
        """Append the turns (ids, first id of the text, is it learnt) that no member has yet."""
        at = -1
        for ids, text_at, learnt in turns:
            known = self.below.get((at, ids))
            at = self._emit(at, ids, text_at, learnt) if known is None else known
        self.members.append({"conv_id": conv_id, "last_turn": at})

    def _emit(self, parent: int, ids: bytes, text_at: int, learnt: bool) -> int:
        start, n = self.size, len(ids) // 4
        attends, position = [], 0
        if parent >= 0:
            above = self.turns[parent]
            position = above["position"] + above["stop"] - above["start"]
            attends = [*above["attends"], {"start": above["start"], "stop": above["stop"]}]
            if len(attends) > 1 and attends[-2]["stop"] == attends[-1]["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "stop": attends[-1]["stop"]}]
        # the mark that closes the turn follows the learnt text
        loss = {"start": start + text_at, "stop": start + n - 1} if learnt else None
        self.turns.append({"start": start, "stop": start + n, "position": position, "loss": loss, "attends": attends})
        self.ids.append(ids)
        self.size += n
        self.below[parent, ids] = len(self.turns) - 1
        return len(self.turns) - 1

    def row(self) -> pa.RecordBatch:
        return pa.record_batch([[b"".join(self.ids)], [self.turns], [self.members]], schema=PACK)


def pack_conversations(conversations: DataFrame, tokenizer_json: str, max_tokens: int = 8192) -> DataFrame:
    """Token sequences of (conv_id, turns) rows; see ``conversations.gather``.

    ``ids`` are unsigned 32-bit numbers. Every entry of ``turns`` spans the tokens ``start``
    to ``stop``, whose position ids count up from ``position``. Besides the earlier tokens of
    their own turn, they attend to those of ``attends``. ``loss`` spans the text of an
    assistant's turn, the only tokens to learn; it is null for others. ``conversations``
    names each member's last turn, -1 if it has none.

    A sequence is closed after it reaches ``max_tokens``, and the next one repeats the
    shared turns that it needs. No conversation is cut or left out, however long. Null
    roles and texts count as empty, and repeated conversations share all their tokens.
    """
    rules = conversations.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(rules.value)
        open_id, close_id = (i.to_bytes(4, "little") for i in control_ids(rules.value))
        pack = Pack()
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                rows = batch.slice(at, _TOGETHER).to_pylist()
                talks = [[(t["role"] or "", t["text"] or "") for t in r["turns"] or []] for r in rows]
                distinct = list({t for talk in talks for t in talk})
                roles = list({role for role, _ in distinct})
                heads = dict(zip(roles, encode([escape_role(r) + "\n" for r in roles])))
                formatted = {}
                for (role, text), ids in zip(distinct, encode([escape(t) for _, t in distinct])):
                    head = open_id + heads[role]
                    formatted[role, text] = (head + ids + close_id, len(head) // 4, role == "assistant")
                for row, talk in zip(rows, talks):
                    pack.add(row["conv_id"], [formatted[t] for t in talk])
                    if pack.size >= max_tokens:
                        yield pack.row()
                        pack = Pack()
        if pack.members:
            yield pack.row()

    return (with_key(conversations.select("conv_id", "turns")).repartitionByRange("key", "conv_id")
            .sortWithinPartitions("key", "conv_id").select("conv_id", "turns").mapInArrow(run, PACK_DDL))


@lru_cache(1)
def control_ids(tokenizer_json: str) -> tuple[int, int]:
    """Ids of the marks that open and close a turn."""
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    return size, size + 1


@lru_cache(1)
def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for; nothing for the two marks.

    Such vocabularies write a byte as its Latin-1 character if that is visible, and the
    others in order as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    table = [b""] * (len(vocabulary) + 2)
    for token, i in vocabulary.items():
        table[i] = bytes(letters[c] for c in token)
    return table


def read_packs(packs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Conversations of ``pack_conversations``, as a model would see them.

    Each is put together from the tokens that its last turn attends to, and the turn itself.
    ``loss_text`` joins the texts under the loss spans, and ``formatted_chars`` counts the
    code points of the formatted conversation.
    """
    rules = packs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(rules.value)
        opening = control_ids(rules.value)[0]
        for batch in batches:
            for at in range(batch.num_rows):
                pack = batch.slice(at, 1).to_pylist()[0]
                ids = np.frombuffer(pack["ids"], "<u4")
                parts = [table[i] for i in ids.tolist()]
                starts = np.flatnonzero(ids == opening)
                stops = np.append(starts[1:], len(ids))
                whole = [b"".join(parts[a:b]).decode() for a, b in zip(starts.tolist(), stops.tolist())]
                learnt = np.zeros(len(ids), bool)
                for turn in pack["turns"]:
                    if turn["loss"]:
                        learnt[turn["loss"]["start"]:turn["loss"]["stop"]] = True
                masked = [b"".join(compress(parts[a:b], learnt[a:b].tolist())).decode() if learnt[a:b].any() else ""
                          for a, b in zip(starts.tolist(), stops.tolist())]
                rows = []
                for member in pack["conversations"]:
                    spans = []
                    if member["last_turn"] >= 0:
                        last = pack["turns"][member["last_turn"]]
                        spans = [*last["attends"], last]
                    seen = [i for s in spans for i in range(*np.searchsorted(starts, (s["start"], s["stop"])))]
                    said = [whole[i].split("\n", 1) for i in seen]
                    rows.append({
                        "conv_id": member["conv_id"],
                        "turns": [{"role": unescape_role(r), "text": unescape(t)} for r, t in said],
                        "loss_text": "".join(unescape(masked[i]) for i in seen),
                        "formatted_chars": sum(len(whole[i]) + len(OPEN) + len(CLOSE) for i in seen)})
                yield pa.RecordBatch.from_pylist(rows, schema=_READ)

    return packs.mapInArrow(run, READ_DDL)


_READ = pa.schema([("conv_id", pa.int64()),
                   ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                   ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
