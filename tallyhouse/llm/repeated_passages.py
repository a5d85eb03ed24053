"""Remove long passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import SpanHasher, slabs
from tallyhouse.llm.work import send_code, stored


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours of `x`."""
    span = 1
    while span * 2 <= width:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def sampled_suffixes(texts: list[bytes], length: int, sample: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of `length` bytes or more: (place in `texts`, rows of [mark, first, last, key, whole]).

    The strings of `length` bytes that start at `first` to `last` all lead to
    the same sampled suffix at `mark`: the place within them whose next `sample`
    bytes have the least hash.  `key` is that hash and `whole` the hash of all bytes
    they cover.  Equal strings have the same sampled suffix at the same
    distance, whatever stands around them.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return
    hashes = SpanHasher(data)
    at = np.arange(len(data) - sample + 1)
    bits = np.uint64(max(22, len(data).bit_length()))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    ranked = hashes(at, at + sample) & ~mask | at.astype(np.uint64)
    least = (sliding_least(ranked, length - sample + 1) & mask).astype(np.int64)
    end = np.cumsum([len(t) for t in texts])
    for i, t in enumerate(texts):
        if len(t) >= length:
            start = end[i] - len(t)
            own = least[start : end[i] - length + 1]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            last = np.append(first[1:], len(own)) - 1
            chosen = own[first]
            whole = hashes(start + first, start + last + length)
            yield i, np.stack([chosen - start, first, last, hashes(chosen, chosen + sample).view(np.int64), whole.view(np.int64)])


def cut_text(text: bytes, starts: list, length: int) -> tuple[list[dict], bytes]:
    """The maximal runs covered by `length` bytes from the given ranges of starts, and the bytes outside them."""
    data = np.frombuffer(text, np.uint8)
    depth = np.zeros(len(data) + 1, np.int32)
    for first, last in starts:
        depth[first] += 1
        depth[last + length] -= 1
    gone = np.cumsum(depth) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], data[~gone[:-1]].tobytes()


LEVEL = "mark int, first int, last int, times long, key long, whole long"


def strings_in_steps(text: bytes, ranges: list[dict], length: int, step: int) -> np.ndarray:
    """Each range of starts cut into steps at fixed distances from its mark: rows of [mark, first, last, times, key, whole].

    `key` is the hash of the bytes that all strings of a full step share, `whole` of all bytes the present ones cover.
    """
    hashes = SpanHasher(np.frombuffer(text, np.uint8))
    out = []
    for r in ranges:
        far, near = (r["mark"] - r["first"]) // step, (r["mark"] - r["last"]) // step
        edge = r["mark"] - np.arange(far, near - 1, -1) * step  # the last start of each step
        first, last = np.maximum(edge - step + 1, r["first"]), np.minimum(edge, r["last"])
        key, whole = hashes(edge, edge - step + 1 + length), hashes(first, last + length)
        same = np.ones(len(edge), np.int64)
        out.append(np.stack([same * r["mark"], first, last, same * r["times"], key.view(np.int64), whole.view(np.int64)]))
    return np.hstack(out)


def resolve(level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges of starts that are repeated as a whole, and one range of each kind that only shares its key with others.

    Ranges that stand for several equal ones (`times`) are known to be repeated and only serve as partners.
    """
    twice = level.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1").select("key")
    shared = stored(level.join(twice, "key"), "shared-ranges")
    one = F.min(F.struct("doc_id", "print", "mark", "first", "last")).alias("one")
    kinds = stored(shared.groupBy("key", "whole").agg(F.sum("times").alias("n"), one), "kinds-of-ranges")
    equal = shared.where("times = 1").join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"])
    mixed = kinds.groupBy("key").agg(F.count("*").alias("k"), F.min("n").alias("least")).where("k > 1 and least = 1")
    return equal.select("doc_id", "print", "first", "last"), kinds.join(mixed.select("key"), "key").select("one.*", F.col("n").alias("times"))


def maybe_among(docs: DataFrame, wanted: DataFrame, bits: int = 23) -> DataFrame:
    """`docs` with a column `maybe`: false only where no row of `wanted` has the same `print`.

    A filter of 2**bits bits, in at most 2**(bits - 6) rows, is broadcast, so
    that texts without a partner are not shuffled.  Its size is fixed: with
    very many prints it lets more texts pass, which costs time and nothing else.
    """
    place = lambda: F.pmod("print", F.lit(1 << bits))
    word, bit = F.shiftright(place(), 6), (place() % 64).cast("int")
    filled = wanted.select(word.alias("_word"), F.expr(f"shiftleft(1L, cast(pmod(print, {1 << bits}) % 64 as int))").alias("b"))
    filled = filled.groupBy("_word").agg(F.bit_or("b").alias("_bits"))
    marked = docs.withColumn("_word", word).join(F.broadcast(filled), "_word", "left")
    return marked.withColumn("maybe", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def repeated_starts(docs: DataFrame, length: int = 400, sample: int = 100, steps: tuple[int, ...] = (16, 1)) -> DataFrame:
    """(doc_id, print, starts) for documents with repeats; `docs` has (doc_id, print, text).

    `starts` lists ranges of the byte places where a string of `length` bytes
    starts that also starts somewhere else.  `print` tells documents with equal
    doc_id apart.

    Suffixes are sampled by content, about one in 150, and only these are
    grouped over the corpus.  What they show is induced for the suffixes before
    them: a sample without a partner rules out a repeat; where all bytes around
    two samples agree, so do all strings through them.  Where only the samples
    agree, the strings are cut into finer steps, down to single ones, and the
    same is asked again of one range of each kind.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "print", "mark", "first", "last", "times", "key", "whole"]

    def level(batch: pa.RecordBatch, which: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.hstack(rows)
        at = pa.array(np.repeat(which, [x.shape[1] for x in rows]))
        places = [pa.array(c.astype(np.int32)) for c in columns[:3]]
        return pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *places, *map(pa.array, columns[3:])], names)

    def sample_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() if t else b"" for t in batch.column(2).to_pylist()]
            for a, b in slabs(texts):
                found = list(sampled_suffixes(texts[a:b], length, sample))
                if found:
                    yield level(batch, [a + i for i, _ in found], [np.insert(x, 3, 1, axis=0) for _, x in found])

    def cut_ranges(step: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (text, ranges) in enumerate(zip(batch.column(2), batch.column(3))):
                    yield level(batch, [i], [strings_in_steps(text.as_py().encode(), ranges.as_py(), length, step)])

        return cut

    schema = f"doc_id {kind}, print long, {LEVEL}"
    now = stored(docs.mapInArrow(sample_texts, schema), "sampled-suffixes")
    found, open_ranges = resolve(now)
    for step in steps:
        asked = open_ranges.groupBy("doc_id", "print").agg(F.collect_list(F.struct("mark", "first", "last", "times")).alias("ranges"))
        asked = stored(asked, "open-ranges")
        texts = _with_key(maybe_among(docs, asked).where("maybe"), asked, "inner").select("doc_id", "print", "text", "ranges")
        now = stored(texts.mapInArrow(cut_ranges(step), schema), "steps")
        equal, open_ranges = resolve(now)
        found = found.unionByName(equal)
    return found.groupBy("doc_id", "print").agg(F.collect_list(F.struct("first", "last")).alias("starts"))


def _with_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on doc_id and print, where a null doc_id equals a null doc_id."""
    right = other.withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("print", "_print")
    return docs.join(right, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("print") == F.col("_print")), how).drop("_doc_id", "_print")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Remove from every text the bytes covered by a string of `length` bytes that also starts anywhere else.

    Returns (doc_id, n_bytes, removed, kept), one row for each row of `docs`:
    `removed` lists the maximal removed runs as byte places, end exclusive, and
    `kept` is the remaining UTF-8 bytes, which may split a character.  Repeats
    are judged on the input, overlapping ones included, and never cross
    documents.  Null texts count as empty; repeated rows are each other's copies.
    """
    send_code(docs.sparkSession)
    told = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(told).alias("print"), told.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slabs(batch.column(1), size=lambda t: len(t.as_buffer() or b"")):
                size, removed, kept = [], [], []
                for text, starts in zip(batch.column(1)[a:b], batch.column(2)[a:b]):
                    raw = text.as_py().encode()
                    runs, rest = cut_text(raw, [(s["first"], s["last"]) for s in starts.as_py() or ()], length)
                    size.append(len(raw))
                    removed.append(runs)
                    kept.append(rest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(size, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    starts = stored(repeated_starts(rows, length), "repeated-starts")
    parted = maybe_among(rows, starts)
    marked = _with_key(parted.where("maybe"), starts, "left").select("doc_id", "text", "starts")
    alone = parted.where("not maybe").select("doc_id", "text", F.lit(None).cast(starts.schema["starts"].dataType).alias("starts"))
    marked = marked.unionByName(alone)
    return marked.mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
