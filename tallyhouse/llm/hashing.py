"""Vectorised hashes over a batch of texts: 64-bit mixing, word and window hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """MULTIPLIER**i and its inverse modulo 2**64, for i below n."""
    up, down = np.full(n, MULTIPLIER, np.uint64), np.full(n, pow(int(MULTIPLIER), -1, 2**64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHasher:
    """Hashes of any spans of one byte buffer: equal bytes give equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def slabs(texts: Sequence, limit: int = 1 << 21, size: Callable = len) -> Iterator[tuple[int, int]]:
    """Ranges of `texts` of about `limit` bytes each; a longer text makes a range of its own."""
    first = held = 0
    for i, t in enumerate(texts):
        more = size(t)
        if held and held + more > limit:
            yield first, i
            first, held = i, 0
        held += more
    if first < len(texts):
        yield first, len(texts)


def text_parts(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, list[str]]]:
    """`texts` in ranges of about `limit` bytes, of which only one at a time becomes Python strings; nulls are empty."""
    for a, b in slabs(pc.binary_length(texts).fill_null(0).to_pylist(), limit, int):
        yield a, b, texts.slice(a, b - a).fill_null("").to_pylist()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts in order, where each text's words start, and the words' bytes."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = SPACE[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edge[::2], edge[1::2]
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    return SpanHasher(data)(start, end), np.searchsorted(start, first), end - start


def shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of `width` words.

    A text of fewer words counts as one run of all its words; one without words has none.
    """
    words, first, _ = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        runs = mix(runs + words[i : len(words) - width + 1 + i]) if len(runs) else runs
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.zeros(int(b > a), np.uint64)
            for w in words[a:b]:
                whole = mix(whole + w)
            out.append(whole)
    return out
