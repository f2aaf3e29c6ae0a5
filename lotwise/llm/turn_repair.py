"""Cheapest repair of conversations whose turns are missing, empty, repeated or cut short.

A repaired conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's turn. Each row is kept, deleted or given another role, and empty turns
can be inserted. The order of turns is a machine of four states: nothing yet, after the
system's, after a user's and after an assistant's turn. Repair is the cheapest way through
it, and of equally cheap ones that whose edits spell the least word.

Only two vectors of four costs are held at a time. One runs forward to the middle of the
conversation and one backward from its end; the state in which the best way crosses the
middle splits the task into two halves, each solved likewise. So memory grows with the
conversation itself and not with all its states.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: Edits by their initials: delete, insert, keep, change the role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SPACE = " \t\n\v\f\r"
NO_WAY = 1 << 60

# state that a role's initial leads to
_KEPT = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
         AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
# state after an inserted turn or a new role, which is the assistant's after a user's turn only
_NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# edits that complete the last pair
_FINISH = {START: (0, ""), AFTER_SYSTEM: (2 * INSERT_COST, 2 * INSERT), AFTER_USER: (INSERT_COST, INSERT),
           AFTER_ASSISTANT: (0, "")}

SCHEMA = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
       "repaired array<struct<role: string, text: string>>")


def _steps(initial: str, faulty: bool, truncated: bool) -> list[tuple[int, int, int, str]]:
    """Ways to deal with one row: (state before, state after, cost, edits), the best for each pair."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for n in range(3):                        # two insertions reach every state that any number does
            cost, edits = n * INSERT_COST, n * INSERT
            ways = [(state, cost + DELETE_COST, edits + DELETE)]
            if not faulty:
                extra = TRUNCATED_COST * truncated
                ways.append((_NEXT[state], cost + REROLE_COST + extra, edits + REROLE))
                if initial in _KEPT[state]:
                    ways.append((_KEPT[state][initial], cost + extra, edits + KEEP))
            for after, *way in ways:
                best[before, after] = min(best.get((before, after), (NO_WAY, "")), tuple(way))
            state = _NEXT[state]
    return [(p, q, *way) for (p, q), way in best.items()]


# a row's code: its role's initial, in upper case if the text is cut short; x if it must go
_STEPS = {c: _steps(c.lower(), c == "x", c.isupper()) for c in "suaoSUAOx"}


def _forward(codes: str, state: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state after all rows, and the order of the edits that do so.

    Edits that deal with the same rows never start each other, so the order of
    two ways is settled before their next row.
    """
    costs, ranks = [NO_WAY] * 4, [0] * 4
    costs[state] = 0
    for code in codes:
        best = [(NO_WAY, 0, "")] * 4
        for p, q, cost, edits in _STEPS[code]:
            way = (costs[p] + cost, ranks[p], edits)
            if way < best[q]:
                best[q] = way
        costs = [min(b[0], NO_WAY) for b in best]
        order = sorted(range(4), key=lambda q: best[q][1:])
        for rank, q in enumerate(order):
            ranks[q] = rank
    return costs, ranks


def _backward(codes: str, state: int) -> list[int]:
    """Least cost of reaching ``state`` after all rows from each state before them."""
    costs = [NO_WAY] * 4
    costs[state] = 0
    for code in reversed(codes):
        before = [NO_WAY] * 4
        for p, q, cost, _ in _STEPS[code]:
            before[p] = min(before[p], costs[q] + cost)
        costs = before
    return costs


def _between(codes: str, first: int, last: int) -> str:
    """The best edits that lead from one state to another."""
    if len(codes) == 1:
        return next(edits for p, q, _, edits in _STEPS[codes] if (p, q) == (first, last))
    middle = len(codes) // 2
    costs, ranks = _forward(codes[:middle], first)
    rest = _backward(codes[middle:], last)
    cross = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return _between(codes[:middle], first, cross) + _between(codes[middle:], cross, last)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits of the best repair of the rows with these codes."""
    if not codes:
        return 0, ""
    costs, ranks = _forward(codes, START)
    last = min(range(4), key=lambda s: (costs[s] + _FINISH[s][0], ranks[s]))
    return costs[last] + _FINISH[last][0], _between(codes, START, last) + _FINISH[last][1]


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    rows, state, out = iter(turns), START, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _KEPT[state][role[0]]
        else:
            state = _NEXT[state]
            role = "user" if state == AFTER_USER else "assistant"
        out.append((role, text))
    return out


def repair_turns(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, edits and repaired turns of one conversation: the columns after conv_id."""
    counts, seen, codes = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for role, text in turns:
        solid = text.rstrip(SPACE)
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
        if fault:
            counts[fault] += 1
    known = {n for n in numbers if n is not None}
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits("".join(codes))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *counts.values(), illegal, cost, edits,
            apply_edits(turns, edits))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and repair of (conv_id, turns) rows; see ``conversations.gather``.

    The first fault of each row counts: ``blank`` without any character but white space,
    ``duplicate`` if the conversation had the same role and text before, ``truncated`` if
    the text doesn't end in a full stop, exclamation or question mark. ``gaps`` counts
    missing turn numbers and ``illegal`` the neighbours whose roles can't follow each other.

    ``audit`` spells the edits in order: D(elete), I(nsert an empty turn), K(eep) and
    R(ole changed). Blank rows and duplicates must be deleted. ``cost`` adds 4 for a
    deletion, 3 for an insertion or a new role and 3 for a truncated row that stays.
    ``repaired`` holds the turns that result.

    Null roles and texts count as empty. A conversation without turns, an empty or a
    null array, has no faults and stays empty. Each row counts, also if it repeats an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for r in batch.slice(at, 500).to_pylist():
                    turns = r["turns"] or []
                    *found, repaired = repair_turns([t["turn"] for t in turns],
                                                    [(t["role"] or "", t["text"] or "") for t in turns])
                    rows.append((r["conv_id"], *found, [{"role": a, "text": b} for a, b in repaired]))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)

    return conversations.select("conv_id", "turns").mapInArrow(run, DDL)
