"""Pack documents into fixed-length token sequences by fitted length patterns."""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import text_parts
from tallyhouse.llm.token_ids import encoder
from tallyhouse.llm.work import send_code, stored


def length_patterns(lengths: np.ndarray, capacity: int, choices: int = 24) -> np.ndarray:
    """Patterns of two or three of the `lengths` that fill `capacity` exactly, one per row, padded with 0.

    Triples take up to `choices` middle lengths, evenly spread, for each longest one.
    """
    have = np.zeros(capacity + 1, bool)
    have[lengths] = True
    found = []
    for longest in lengths[lengths * 3 >= capacity]:
        rest = capacity - longest
        if 0 < rest <= longest and have[rest]:
            found.append((longest, rest, 0))
        middle = np.arange((rest + 1) // 2, min(rest - 1, longest) + 1)
        middle = middle[have[middle] & have[rest - middle]] if len(middle) else middle
        for m in middle[np.unique(np.linspace(0, len(middle) - 1, choices).astype(int))] if len(middle) else ():
            found.append((longest, m, rest - m))
    return np.array(found, np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to come nearest to the histogram.

    Multiplicative updates keep every count at or above zero and never raise the squared error.
    """
    counts = np.concatenate([[0.0], histogram[1:].astype(float)])
    used = patterns > 0
    wanted = np.where(used, counts[patterns], 0).sum(1)
    repeats = np.full(len(patterns), histogram.sum() / max(1, 3 * len(patterns)))
    for _ in range(steps):
        got = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        repeats *= wanted / np.maximum(np.where(used, got[patterns], 0).sum(1), 1e-12)
    return repeats


class Layout:
    """Ranges of equal sequences, and for every length which of its pieces go where."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.slots = capacity, 0, []
        self.placed = defaultdict(int)
        self.room = defaultdict(list)  # free tokens -> ranges (first sequence, how many)
        self.free = []  # the keys of `room` in order

    def open(self, many: int) -> int:
        self.sequences += many
        return self.sequences - many

    def put(self, length: int, first: int, many: int, offset: int) -> None:
        """The next `many` pieces of `length` go to `many` sequences from `first` on, each at `offset`."""
        self.slots.append((length, self.placed[length], first, offset))
        self.placed[length] += many

    def leave(self, free: int, first: int, many: int) -> None:
        if free and many:
            if not self.room[free]:
                bisect.insort(self.free, free)
            self.room[free].append((first, many))

    def best_fit(self, length: int, many: int) -> None:
        """Put `many` pieces of `length` where the least room is left over."""
        while many:
            at = bisect.bisect_left(self.free, length)
            if at < len(self.free):
                free = self.free[at]
                first, ranges = self.room[free].pop()
                if not self.room[free]:
                    self.free.pop(at)
            else:
                free, ranges = self.capacity, -(-many // (self.capacity // length))
                first = self.open(ranges)
            each = min(free // length, many)
            full = min(ranges, many // each)
            for i in range(each):
                self.put(length, first, full, self.capacity - free + i * length)
            self.leave(free - each * length, first, full)
            self.leave(free, first + full, ranges - full)
            many -= full * each


def plan_layout(histogram: np.ndarray, capacity: int) -> Layout:
    """Where the pieces counted in `histogram` (by length) go.

    Patterns that fill a sequence exactly are repeated as often as the fitted
    counts say, rounded up while pieces remain; what is left is packed longest
    first by best fit.  The work depends on the capacity, not on the number of
    pieces.
    """
    left, layout = histogram.astype(np.int64).copy(), Layout(capacity)
    if left[capacity]:
        layout.put(capacity, layout.open(int(left[capacity])), int(left[capacity]), 0)
        left[capacity] = 0
    patterns = length_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            parts = [int(x) for x in patterns[i] if x]
            many = min(int(np.ceil(repeats[i])), *(int(left[x]) // parts.count(x) for x in parts))
            if many:
                first, offset = layout.open(many), 0
                for x in parts:
                    layout.put(x, first, many, offset)
                    left[x] -= many
                    offset += x
    for length in np.flatnonzero(left)[::-1]:
        layout.best_fit(int(length), int(left[length]))
    return layout


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_number, doc_id, piece, start, length, ids_crc32): each document's ids and an end id, cut every `capacity` ids.

    `tokenizer` is the content of a tokenizers file.  Null texts count as empty: they give the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for a, _, texts in text_parts(batch.column(2)):
                rows = []
                for i, ids in enumerate(encode(texts), a):
                    ids = np.concatenate([ids.astype("<u4"), end])
                    rows += [(i, n, s, min(capacity, len(ids) - s), zlib.crc32(ids[s : s + capacity])) for n, s in enumerate(range(0, len(ids), capacity))]
                which, *columns = zip(*rows)
                keys = [batch.column(c).take(pa.array(which)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                    ["row_number", "doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row_number"), F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row_number long, doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, key: str = "doc_id", text: str = "text",
    shares: int = 256,
) -> DataFrame:
    """Pack all documents into few sequences of at most `capacity` tokens.

    Returns the columns of `token_pieces` with `sequence_id` and `offset`, one
    row per piece.  Only documents longer than `capacity` are cut.  Repeated
    rows are packed as often as they occur; an empty table gives no rows.

    The caller sees one count per length.  Pieces find their places by their
    rank among those of equal length, counted in `shares` parts so that a very
    common length is no single task's work.
    """
    send_code(docs.sparkSession)
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, key, text), "pieces")
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("row_number", "piece"), F.lit(shares)))
    counts = stored(pieces.groupBy("length", "share").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    slots = np.array(sorted(plan_layout(histogram, capacity).slots), np.int64).reshape(-1, 4)
    marks = slots[:, 0] << 48 | slots[:, 1]

    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    among = Window.partitionBy("length", "share").orderBy("row_number", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(among) - 1).join(base, ["length", "share"])
    names = ["row_number", "doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(6).to_numpy()
            slot = slots[np.searchsorted(marks, batch.column(4).to_numpy() << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], [*names, "sequence_id", "offset"]
            )

    out = ranked.select(*names, (F.col("rank") + F.col("base")).cast("long").alias("rank"))
    kind = docs.schema[key].dataType.simpleString()
    return out.mapInArrow(place, f"row_number long, doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
