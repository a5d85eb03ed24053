"""Token ids of whole texts, by encoding each repeated piece of text only once."""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np

SPACE = r" \t\n\r\f\v\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: Places where word-splitting tokenizers always split: before white space, and between a letter and closing stops.
PIECE = re.compile(rf"[{SPACE}]*[{LETTER}]++(?=[.,]*(?:[{SPACE}]|\Z))|[.,]+(?=[{SPACE}]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def vocabulary(path: str) -> str:
    """The tokenizer file's content, to be shipped to the tasks: only the caller needs the file."""
    return Path(path).read_text(encoding="utf-8")


def largest_id(content: str) -> int:
    """The largest id of the tokenizer `content`, added tokens included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(content).get_vocab().values(), default=0)


class Encoder:
    """Ids of batches of texts, equal to encoding every text as a whole without special tokens.

    Suits tokenizers that split text into words before merging, with white
    space joined to the word behind it or dropped.  Pieces are encoded once and
    remembered, about `memory` of them: when half of that is new, pieces not
    seen since the last time are forgotten.
    """

    def __init__(self, content: str, memory: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.memory, self.known, self.older = Tokenizer.from_str(content), memory, {}, {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [PIECE.findall(text) for text in texts]
        if len(self.known) > self.memory // 2:
            self.known, self.older = {}, self.known
        unknown = set(filterfalse(self.known.__contains__, chain.from_iterable(pieces)))
        self.known.update((piece, self.older[piece]) for piece in unknown if piece in self.older)
        new = [piece for piece in unknown if piece not in self.older]
        for piece, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = array("I", coded.ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.uint32) for found in pieces]


_encoders: dict[int, Encoder] = {}


def encoder(content: str) -> Encoder:
    """This worker's encoder for the tokenizer `content`; later tasks of the worker find its memory filled.

    Tasks keep all cores busy already, so the tokenizer starts no threads of its own unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    known = hash(content)
    if known not in _encoders:
        _encoders.clear()
        _encoders[known] = Encoder(content)
    return _encoders[known]
