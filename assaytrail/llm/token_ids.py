"""Whole texts to token ids with a given byte-level BPE tokenizer file, memoised by word.

The tokenizers used here never form a token across a single space that has a
non-space character on both sides, so a text is encoded as the ids of its
space-separated pieces one after the other. Most pieces recur, and each worker
remembers the ids of the pieces it met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import cache, lru_cache, partial
from itertools import takewhile
from os.path import commonprefix

_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Pieces a worker remembers before it starts afresh (about 220 bytes each).
REMEMBERED = 700_000


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """The tokenizer's JSON text, read on the driver and sent to the tasks with their code.

    `folder` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


class _Loose(Exception):
    """A piece is empty or begins or ends with white space: the text has wider gaps than single spaces."""


def _encode(tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _Pieces(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers; unknown pieces are encoded on first use.

    No instance refers to itself, so its memory is free as soon as nobody uses it.
    """

    def __init__(self, tokenizer, lead: str, start: _Pieces | None = None):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.lead, self.encode = lead, partial(_encode, tokenizer)
        self.start = start  # for pieces after a line break, which have no leading space; None: this one
        self.model, self.normalizer = tokenizer.model, tokenizer.normalizer
        # What the model gets for a leading space: nothing, if the tokenizer drops white space.
        before = tokenizer.pre_tokenizer.pre_tokenize_str(lead + "a")[0][0]
        self.mark = before[: -len("a")]
        self.encode_marks = cache(self.encode)
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        letters = piece.rstrip(",.")
        out = self.encode_word(letters)
        if not out:
            return self.encode_other(piece)
        if len(letters) < len(piece):  # marks after letters are tokens of their own
            out += self.encode_marks(piece[len(letters) :])
        return self.remember(piece, out)

    def remember(self, piece: str, ids: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode_word(self, piece: str) -> bytes:
        """Ids of a piece of letters alone, which no tokenizer splits before its model sees it; else nothing.

        The model alone is several times faster than the whole tokenizer.
        """
        if not piece.isalpha():
            return b""
        if self.normalizer:
            piece = piece.lower() if piece.isascii() else self.normalizer.normalize_str(piece)
            if not piece.isalpha():
                return b""
        if not piece.isascii():
            piece = self.bytes.pre_tokenize_str(piece)[0][0]
        return array("I", [t.id for t in self.model.tokenize(self.mark + piece)]).tobytes()

    def encode_other(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Loose
        before, line_break, after = piece.partition("\n")
        if line_break and not before[-1].isspace() and not after[0].isspace():
            start = self if self.start is None else self.start
            return self[before] + self.encode_marks("\n") + start[after]
        return self.remember(piece, self.encode(self.lead + piece))


class TextEncoder:
    """Encodes texts one by one, just as the tokenizer does, but faster."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = tokenizer
        # Special tokens within a text keep their ids; such texts go through the tokenizer as they are.
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.mark = "".join(takewhile(lambda c: not c.isalnum(), commonprefix(special))) if special else None
        self.first = _Pieces(tokenizer, "")
        self.rest = _Pieces(tokenizer, " ", self.first)

    def __call__(self, text: str | None, end: bytes = b"") -> bytes:
        """Ids of the whole text (NULL: none) as little-endian unsigned 32-bit integers, then `end`."""
        if not text:
            return end
        if self.mark is not None and self.mark in text:
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes() + end
        pieces = text.split(" ")
        try:
            return self.first[pieces[0]] + b"".join(map(self.rest.__getitem__, pieces[1:])) + end
        except _Loose:
            pieces = _BREAK.split(text)
            # Only the text's own edges can still be white space.
            last = self.rest.encode(" " + pieces.pop()) if len(pieces) > 1 else b""
            return self.first.encode(pieces[0]) + b"".join(map(self.rest.__getitem__, pieces[1:])) + last + end

    def all(self, texts: Iterable[str | None], end: bytes = b"") -> list[bytes]:
        return [self(t, end) for t in texts]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder for this tokenizer: faster, as all its tasks share the pieces, but it stays in memory."""
    return TextEncoder(tokenizer_json)
