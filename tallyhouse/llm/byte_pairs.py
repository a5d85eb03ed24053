"""Byte-pair encoding by a finite-state transducer, and decoding of streamed ids."""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import text_parts
from tallyhouse.llm.work import send_code

#: How byte-level tokenizers of this kind split a text; merges never cross the splits.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space behind a character that isn't white space always begins a new match of the pattern.
BREAK = re.compile(r"(?<=\S) ")
BYTES = [bytes((b,)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line) with their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class Merges:
    """How each token is built from two others, and which tokens can stand side by side.

    A token's parts must have lower ranks than itself, as in every trained vocabulary.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.text = ranks, {rank: token for token, rank in ranks.items()}
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, int], list[int]] = {}

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives `token`; None for a single byte or if no merge gives it."""
        if token not in self._parts:
            text, found = self.text[token], None
            for cut in range(1, len(text)):
                a, b = self.ranks.get(text[:cut], inf), self.ranks.get(text[cut:], inf)
                if a < token and b < token and self.made(a) and self.made(b) and self.apart(a, b, token):
                    found = a, b
                    break
            self._parts[token] = found
        return self._parts[token]

    def made(self, token: int) -> bool:
        """Whether merging single bytes can give `token`."""
        return len(self.text[token]) == 1 or self.parts(token) is not None

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens at one side of `token` while it grows from a byte."""
        if (token, side) not in self._edges:
            parts = self.parts(token)
            self._edges[token, side] = [*(self._edge(parts[side], side) if parts else ()), token]
        return self._edges[token, side]

    def apart(self, left: int, right: int, below: float = inf) -> bool:
        """Whether merges of a rank under `below` give `left` and `right` from their joined bytes.

        Follows the tokens on both sides of the border as they grow in order
        of rank.  They stay apart unless those at the border can merge before
        either is used up by its own next merge; of equal ranks the left goes first.
        """
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            across = self.ranks.get(self.text[a[i]] + self.text[b[j]], inf)
            next_a, next_b = (a[i + 1] if i + 1 < len(a) else inf), (b[j + 1] if j + 1 < len(b) else inf)
            if across < below and across < next_a and across <= next_b:
                return False
            if next_a == next_b == inf:
                return True
            i, j = (i + 1, j) if next_a <= next_b else (i, j + 1)


class Transducer:
    """Reads bytes and emits token ids, building its states as texts need them.

    The encoding of every beginning of a text is the encoding of a shorter one
    and one more token.  A state therefore holds, for each place where a token
    that is still open may have begun, the tokens up to there and the bytes
    since.  Tokens on which all of these agree are emitted, so none waits for
    more bytes than the longest token has.  At most `memory` moves are kept;
    beyond that the states are built anew.
    """

    def __init__(self, ranks: dict[bytes, int], memory: int = 400_000):
        self.merges, self.memory = Merges(ranks), memory
        self.open = {token[:n] for token in ranks for n in range(1, len(token))}
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.places: list[tuple] = []
        self.moves: dict[int, tuple[int, tuple]] = {}
        self.start = self._state((((None,), b""),))

    def _state(self, places: tuple) -> int:
        """The number of the state of these (tokens, bytes since), times 256 to leave room for a byte."""
        number = self.numbers.setdefault(places, len(self.places) << 8)
        if number == len(self.places) << 8:
            self.places.append(places)
        return number

    def _move(self, state: int, byte: int) -> tuple[int, tuple]:
        places, whole, merges = [], None, self.merges
        for tokens, since in self.places[state >> 8]:
            since += BYTES[byte]
            if whole is None:
                token = merges.ranks.get(since)
                if token is not None and merges.made(token) and (tokens[-1] is None or merges.apart(tokens[-1], token)):
                    whole = (*tokens, token)
            if since in self.open:
                places.append((tokens, since))
        places.append((whole, b""))
        agreed = 1
        while agreed < len(whole) and all(tokens[agreed : agreed + 1] == whole[agreed : agreed + 1] for tokens, _ in places):
            agreed += 1
        if agreed > 1:
            places = [(tokens[agreed - 1 :], since) for tokens, since in places]
        self.moves[state | byte] = move = self._state(tuple(places)), whole[1:agreed]
        return move

    def __call__(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        token = self.merges.ranks.get(piece)
        if token is not None and not self.merges.made(token):  # no merge gives it, but a piece equal to a token is that token
            return [token]
        if len(self.moves) > self.memory:
            self._forget()
        state, ids, known = self.start, [], self.moves.get
        for byte in piece:
            state, emitted = known(state | byte) or self._move(state, byte)
            if emitted:
                ids += emitted
        ids += self.places[state >> 8][-1][0][1:]
        return ids


class Encoder:
    """Ids of whole texts.  The last `memory` different parts between breaks, and as many pieces, are remembered."""

    def __init__(self, ranks: dict[bytes, int], memory: int = 1 << 18):
        import regex

        self.split = regex.compile(PATTERN).findall
        transducer = Transducer(ranks)
        self.piece = lru_cache(memory)(lambda piece: np.array(transducer(piece.encode()), np.int32).tobytes())
        self.known = lru_cache(memory)(lambda part: self.encode(f" {part}"))

    def encode(self, part: str) -> bytes:
        return b"".join(map(self.piece, self.split(part)))

    def __call__(self, text: str) -> bytes:
        """The ids of `text` as 32-bit integers."""
        first, *parts = BREAK.split(text)
        return self.encode(first) + b"".join(map(self.known, parts))


class Decoder:
    """Text of ids that arrive in parts: a character is given out once all its bytes are there.

    Bytes that are no UTF-8 become the replacement character.
    """

    def __init__(self, texts: dict[int, bytes]):
        self.texts, self.utf8 = texts, codecs.getincrementaldecoder("utf-8")("replace")

    def __call__(self, ids: Iterable[int], last: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.texts.__getitem__, ids)), last)


_encoders: dict[int, Encoder] = {}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row of `docs`: its whole text in byte-pair tokens, without special tokens.

    Null texts count as empty and have no ids; repeated rows are encoded each.
    """
    send_code(docs.sparkSession)
    known = hash(frozenset(ranks.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if known not in _encoders:
            _encoders.clear()
            _encoders[known] = Encoder(ranks)
        encoder = _encoders[known]
        for batch in batches:
            for a, b, texts in text_parts(batch.column(1)):
                ids = list(map(encoder, texts))
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(coded: DataFrame, ranks: dict[bytes, int], block: int = 1 << 16) -> DataFrame:
    """`coded` (doc_id, ids) with the `text` that its ids stand for, decoded `block` ids at a time; null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                ids, decoder = batch.column(1)[i].values, Decoder(texts)
                text = None
                if ids is not None:
                    text = "".join(decoder(ids[a : a + block].to_pylist()) for a in range(0, len(ids), block)) + decoder((), last=True)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([text], pa.string())], ["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {coded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
