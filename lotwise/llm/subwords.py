"""Fast exact encoding with a byte-level BPE file of the tokenizers library.

Byte-level BPE cuts a text into pre-tokens and encodes each by itself, and a space
always starts a pre-token unless it lies between other white space. So a text can
be cut there, equal pieces encoded once, and the ids joined: the result is that of
encoding the whole text. Corpora repeat most pieces, which saves most of the work.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")
_SPACE = re.compile(r"\s")
_LONG_PIECE = 64
_TOGETHER = 256


class Encoder:
    """Texts to token ids (little-endian unsigned 32-bit bytes), with a bounded memory of pieces.

    Keys of the memory: ``word`` for a space and a word, ``\\nword`` for a newline and a
    word, and ``(piece,)`` for any other piece.
    """

    def __init__(self, tokenizer_json: str, plain_marks: bool = False, remembered: int = 900_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain_marks
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = remembered
        (self._newline,) = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[str | tuple[str], bytes] = {}
        #: bytes that hold the largest id: 2 or 4
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _learn_words(self, words: list[str], lead: str, prefix: bytes, mark: str) -> None:
        """Encode many words in one text, since each call has a fixed cost.

        A newline between two words is a pre-token and an id of its own.
        """
        groups = [words[i:i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        for group, ids in zip(groups, self._ids([lead + ("\n" + lead).join(g) for g in groups])):
            data = ids.tobytes()
            cuts = [-4, *(np.flatnonzero(ids == self._newline) * 4).tolist(), len(data)]
            for word, a, b in zip(group, cuts, cuts[1:]):
                self._known[mark + word] = prefix + data[a + 4:b]

    def _keys(self, text: str) -> list:
        line = text.replace("\n", " ")
        if line.isprintable() and "  " not in line and line[0] != " " and line[-1] != " ":
            # every white space is one space or newline between two words
            return ("\n" + text).replace("\n", " \n")[1:].split(" ")
        return [p[1:] if p[0] == " " and len(p) > 1 and not _SPACE.search(p, 1) else (p,)
                for p in _CUT.split(text) if p]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none. Special tokens aren't added."""
        known = self._known
        cut = [self._keys(t) if t else [] for t in texts]
        new = set().union(*cut).difference(known)
        others = [p for p in new if p.__class__ is tuple]
        after_newline = [p[1:] for p in new if p.__class__ is str and p[0] == "\n"]
        self._learn_words([p for p in new if p.__class__ is str and p[0] != "\n"], " ", b"", "")
        self._learn_words(after_newline, "", self._newline.to_bytes(4, "little"), "\n")
        known.update(zip(others, [x.tobytes() for x in self._ids([p for (p,) in others])]))
        out = [b"".join(map(known.__getitem__, c)) for c in cut]
        # the first word of a text was looked up as if a newline came before it
        out = [x[4:] if c and c[0].__class__ is str and c[0][0] == "\n" else x for x, c in zip(out, cut)]
        if len(known) > self._limit:
            known.clear()
        else:
            for p in new:
                if len(p if p.__class__ is str else p[0]) > _LONG_PIECE:
                    del known[p]
        return out


@lru_cache(1)
def shared_encoder(tokenizer_json: str, plain_marks: bool = False) -> Encoder:
    """The encoder of this process, so that later tasks know the pieces of earlier ones.

    With ``plain_marks`` the name of a special token in a text is encoded as any other characters.
    """
    return Encoder(tokenizer_json, plain_marks)
