"""Choose documents that resemble a target text: importance weights from hashed runs of words, and a draw by them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import text_parts
from tallyhouse.llm.work import send_code, stored

HEIGHT = 256  # distances from a span's end that the position table holds
LETTER = np.zeros(256, bool)
LETTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def _after_zeros(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksum states after zero bytes: `table` holds the effect of each of the state's four bytes."""
    return table[0][state & 255] ^ table[1][state >> 8 & 255] ^ table[2][state >> 16 & 255] ^ table[3][state >> 24]


def _tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """What a byte adds to a CRC-32 by its distance from the end, the constant of each length, and moves by blocks of zeros.

    Row 0 of the first table stands for bytes behind the end, which add nothing.
    """
    byte = np.array([zlib.crc32(bytes((b,))) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    place = np.zeros((HEIGHT + 1, 256), np.uint32)
    place[1] = byte
    for d in range(2, HEIGHT + 1):
        place[d] = byte[place[d - 1] & 255] ^ place[d - 1] >> 8
    length = np.array([zlib.crc32(bytes(n)) for n in range(HEIGHT)], np.uint32)
    states = (np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)).astype(np.uint32)
    for _ in range(HEIGHT):
        states = byte[states & 255] ^ states >> 8
    jumps = [states]
    while len(jumps) < 32:  # each jump is the one before it, twice
        jumps.append(_after_zeros(jumps[-1], jumps[-1]))
    return place, length, jumps


PLACE, LENGTH, JUMPS = _tables()


def _fold(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Checksum states moved on by `blocks` times HEIGHT zero bytes."""
    for bit, table in enumerate(JUMPS):
        if not (blocks >> bit).any():
            break
        state = np.where(blocks >> bit & 1, _after_zeros(state, table), state)
    return state


def span_parts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What each segment of `data` adds to the checksum of a span that ends at `end` of that segment.

    Segments begin at `start` and reach to the next one.  Bytes at or behind the
    end add nothing.  Parts further than HEIGHT from it are summed in blocks and
    moved to their place.
    """
    size = np.diff(start, append=len(data))
    distance = np.repeat(end, size) - np.arange(len(data))
    if (end - start).max() <= HEIGHT:
        return np.bitwise_xor.reduceat(PLACE.ravel()[np.maximum(distance, 0) << 8 | data], start)
    block = np.maximum(distance - 1, 0) // HEIGHT
    cut = np.union1d(start, np.flatnonzero(np.diff(block, prepend=block[:1])))
    parts = np.bitwise_xor.reduceat(PLACE.ravel()[np.maximum(distance - block * HEIGHT, 0) << 8 | data], cut)
    return np.bitwise_xor.reduceat(_fold(parts, block[cut]), np.searchsorted(cut, start))


def length_constants(length: np.ndarray) -> np.ndarray:
    """The checksums of `length` zero bytes, which those of all spans of that length contain."""
    short = LENGTH[length % HEIGHT]
    return short if length.max(initial=0) < HEIGHT else ~_fold(~short, length // HEIGHT)


def feature_hashes(texts: list[bytes], runs: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to `runs` words, joined by one space; the text each belongs to; and each text's word count.

    Words are runs of digits, letters and characters beyond ASCII; A to Z are
    lower-cased.  All runs that end with a word share the distances of their
    bytes from its end, so each word is summed `runs` times, not each run.
    """
    raw = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = LETTER[raw]
    after = np.concatenate([[False], inside[:-1]]) & ~inside  # one separator behind every word
    keep = inside | after
    data = np.where(inside, raw, 0x20)[keep]
    end = np.flatnonzero(data == 0x20)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(np.flatnonzero(after), first)
    owner, words = np.repeat(np.arange(len(texts)), np.diff(bounds)), np.diff(bounds)
    if not len(end):
        return np.zeros(0, np.uint32), owner, words
    start = np.concatenate([[0], end[:-1] + 1])
    hashes, owners, sums = [], [], np.zeros(len(end), np.uint32)
    for n in range(runs):  # runs of n + 1 words, numbered by their last word
        if n >= len(end):
            break
        sums = sums[1:] if n else sums
        whole = span_parts(data, start, np.concatenate([end[n:], end[len(end) - n :]]))[: len(end) - n]
        sums = sums ^ whole
        within = owner[n:] == owner[: len(owner) - n]
        hashes.append((sums ^ length_constants(end[n:] - start[: len(start) - n]))[within])
        owners.append(owner[n:][within])
    return np.concatenate(hashes), np.concatenate(owners), words


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch's rows in parts of bounded size, with the bytes of their texts."""
    for batch in batches:
        for a, b, texts in text_parts(batch.column("text")):
            yield batch.slice(a, b - a), [t.encode() for t in texts]


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = 10_000) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket; buckets without any are left out.

    Each task adds up its own rows, so at most `buckets` rows of it are shuffled.
    """
    send_code(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in _batches(batches):
            total += np.bincount(feature_hashes(texts)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """Per bucket the log ratio of its share in `target` to its share in `docs`, in thousandths, each count one higher."""
    counts = np.zeros((2, buckets))
    for row, frame in zip(counts, (docs, target)):
        for bucket, n in bucket_counts(frame, text, buckets).collect():  # at most `buckets` rows
            row[bucket] = n
    have, want = counts
    ratio = (want + 1) * (have.sum() + buckets) / ((have + 1) * (want.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least: int = 20, seed: int = 42, buckets: int = 10_000,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents of at least `least` words, those like `target` with higher chance.

    Returns (doc_id, n_features, weight, score, rank), one row for each row of
    `docs`.  The weight is the sum of the gains of a text's features; the score
    adds noise that depends on the key alone, so the highest scores are a draw
    without replacement in proportion to the weights and reruns agree.  Ranks
    count from 1, ties go to the smaller key, null keys last; undrawn rows have none.
    Null texts have no features.
    """
    gains = bucket_gains(docs, target, text, buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _batches(batches):
            hashes, owner, words = feature_hashes(texts)
            weight = np.bincount(owner, gains[hashes % buckets], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount(owner, minlength=len(texts))), pa.array(weight), pa.array(words >= least)],
                ["doc_id", "n_features", "weight", "fit"],
            )

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    weighed = rows.mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, fit boolean")
    weighed = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    # A sort by score gives each row its partition and place there; the partitions' counts turn these into ranks.
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ordered = stored(weighed.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "scores")
    ordered = ordered.withColumn("part", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1))
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if("fit").alias("fit"))  # one row for each partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("fit").over(Window.partitionBy()) * percent / 100)
    rank = F.col("before") + F.col("place") + 1
    placed = ordered.join(F.broadcast(sizes.select("part", before.alias("before"), drawn.alias("drawn"))), "part")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
