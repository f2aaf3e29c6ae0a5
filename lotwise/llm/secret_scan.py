"""Secrets in text: fixed credential patterns plus assignment-aware lexing.

The patterns find ``password = value`` pairs, cloud access keys and long hex
strings. The lexer adds what they cannot see: it parses assignments of source
code and configuration files (``name = "a" + b``, ``"name": "a"``, ``name: a``)
into name-literal pairs, follows names that were assigned earlier, and scores
each literal by how sensitive the name is that it reaches and how random it
looks. ``key = "9fQ..."`` followed by ``client_secret = key`` marks the literal.
A quoted value given directly to a password, secret, token or key is secret up to its
closing quote, whatever characters it has, so passphrases are found whole.

Spans are code point offsets, end exclusive, sorted by start and then by kind in
the order of ``KINDS``. Null and empty texts have none. A result column replaces
an input column of the same name; all others pass through.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_QUOTED = re.compile(r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                     r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"[:=]=?>?")
_NAME = re.compile(r"[A-Za-z0-9_.$-]")
_TERM = re.compile(r"""[ \t]*(?:[rbfuRBFU]{0,2}"((?:[^"\\\n]|\\.)*)"|[rbfuRBFU]{0,2}'((?:[^'\\\n]|\\.)*)'|([^\s"'+,;()\[\]{}]+))""")
_PLUS = re.compile(r"[ \t]*[+.][ \t]*(?=[\"'A-Za-z_])")
#: Name parts and how strongly each marks its value as secret.
_SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
              "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7, "private": 0.7,
              "signing": 0.6, "encryption": 0.6, "access": 0.4, "key": 0.5}
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(r"(?i)x{4,}|\*{3,}|\$\{|<[^>]*>|%\(|\{\{|example|changeme|your[_-]|placeholder|https?://")


def name_weight(name: str) -> float:
    """How strongly a name marks its value as secret: the sum over its parts, at most 1."""
    return min(1.0, sum(_SENSITIVE.get(p.lower(), 0.0) for p in set(_PARTS.findall(name))))


class Value:
    """What a name holds: a literal's span, or the values it was put together from.

    A value knows its characters and refers to its parts, so a name that grows line by line
    costs no more on its last line than on its first.
    """

    __slots__ = ("characters", "parts", "prose", "span")

    def __init__(self, text: str = "", span: tuple[int, int] | None = None, parts: tuple[Value, ...] = ()):
        self.span, self.parts = span, parts
        self.characters = Counter(text)
        self.prose = " " in text or bool(_PLACEHOLDER.search(text))
        for part in parts:
            self.prose |= part.prose
            for c, n in part.characters.items():
                # names that grow by each other would count beyond all bounds
                self.characters[c] = min(self.characters[c] + n, 1 << 40)

    def weight(self) -> float:
        """How random the value looks, 0 to 1; short values, prose and placeholders are 0."""
        n = sum(self.characters.values())
        if n < 8 or self.prose:
            return 0.0
        entropy = -sum(c / n * math.log2(c / n) for c in self.characters.values())
        some = "".join(self.characters)
        kinds = sum(bool(re.search(p, some)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
        return min(1.0, entropy / 4) * (0.4 + 0.2 * kinds if kinds > 1 else 0.3)


def _name_before(text: str, at: int) -> str:
    """The name that an assignment operator at ``at`` gives a value to, or an empty string."""
    end = at
    while end and text[end - 1] in " \t\"']":
        end -= 1
    start = end
    while start and _NAME.match(text[start - 1]):
        start -= 1
    return text[start:end].strip(".-$")


def assigned_literals(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names."""
    known: dict[str, Value] = {}
    secret: list[Value] = []
    done = 0
    for op in _OPERATOR.finditer(text):
        if op.start() < done or op.group() == "==":
            continue
        name = _name_before(text, op.start())
        if not name:
            continue
        literals, at = [], op.end()
        while term := _TERM.match(text, at):
            kind = term.lastindex
            value = term.group(kind)
            if kind < 3:
                literals.append(Value(value, term.span(kind)))
            elif value in known:
                literals.append(known[value])
            elif not op.group().endswith("==") and at == op.end():
                literals.append(Value(value, term.span(3)))
            at = term.end()
            if not (plus := _PLUS.match(text, at)):
                break
            at = plus.end()
        if not literals:
            continue
        done = at
        parts = tuple(dict.fromkeys(literals))
        known[name] = parts[0] if len(parts) == 1 else Value(parts=parts)
        if (weight := name_weight(name)) and weight * known[name].weight() >= threshold:
            secret.append(known[name])
    found: set[tuple[int, int]] = set()
    seen: set[Value] = set()
    while secret:
        value = secret.pop()
        if value not in seen:
            seen.add(value)
            secret += value.parts
            if value.span:
                found.add(value.span)
    return sorted(found)


def find_spans(text: str | None) -> list[dict]:
    """All secret spans of one text, in order."""
    if not text:
        return []
    assigned = [m for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans = [("assign", *m.span()) for m in assigned]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    extra = []
    if "=" in text or ":" in text:
        begun = {m.start(2) for m in assigned}
        quoted = [m.span(m.lastindex) for m in _QUOTED.finditer(text)]
        # after "token: " the quote ends a string, and code follows
        quoted = [(a, b) for a, b in quoted
                  if a in begun or b - a >= 6 and text[a] not in " \t,;:)]}+&" and not _PLACEHOLDER.search(text, a, b)]
        # what one pattern covers wholly isn't reported twice
        covers = sorted((s, e) for _, s, e in spans)
        furthest = [0, *accumulate((e for _, e in covers), max)]
        extra = [("literal", a, b) for a, b in {*quoted, *assigned_literals(text)}
                 if furthest[bisect_left(covers, (a + 1,))] < b]
    return [{"kind": k, "start": a, "end": b}
            for k, a, b in sorted(spans + extra, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))]


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the column ``spans``: every secret of the whole text, with its kind and place."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py()) for t in column], kind)

    return docs.withColumn(spans, scan(F.col(text)))


def redact_text(text: str | None) -> str | None:
    """The text with each secret replaced by a marker; overlapping secrets get one marker."""
    spans = find_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], "[removed secret]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the text column; null texts stay null and no row is dropped."""

    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        return pa.array([redact_text(t.as_py()) for t in column], pa.string())

    return docs.withColumn(text, clean(F.col(text)))
