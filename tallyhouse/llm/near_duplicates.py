"""Near-duplicate documents by dart-throwing MinHash over word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import linked_groups
from tallyhouse.llm.hashing import mix, shingles, text_parts
from tallyhouse.llm.work import identified, send_code, stored


def dart_signatures(elements: list[np.ndarray], weights: list[np.ndarray] | None, size: int) -> np.ndarray:
    """One row of `size` values per weighted set; two rows agree in a share of places near their weighted Jaccard.

    Every unit of an element's weight is a region that receives darts at
    exponential distances, drawn from hashes of the element, the unit and the
    dart's number, so equal regions receive equal darts in every set.  Each
    dart falls on one of `size` coordinates and the earliest dart on each
    coordinate is kept.  Darts are thrown only as far as is needed to reach all
    coordinates, about size * ln(size) in all, whatever the size of the set.
    Weights are whole numbers; None means one for every element.
    An empty set's row is all ones bits.
    """
    count = np.array([len(e) for e in elements])
    owner = np.repeat(np.arange(len(elements)), count)
    cell = np.concatenate(elements) if len(elements) else np.zeros(0, np.uint64)
    if weights is not None:
        times = np.concatenate(weights).astype(np.int64)
        unit = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        owner, cell = np.repeat(owner, times), mix(np.repeat(cell, times) + unit.astype(np.uint64))
        count = np.bincount(owner, minlength=len(elements))
    empty = np.uint64(2**64 - 1)
    best = np.full(len(elements) * size, empty, np.uint64)
    reach = size * (math.log(size) + 3) / np.maximum(count, 1)
    time, dart = np.zeros(len(cell)), np.uint64(0)
    open_cells = np.arange(len(cell))
    while len(open_cells):
        dart += np.uint64(1)
        h = mix(cell[open_cells] + dart * np.uint64(0xD1342543DE82EF95))
        time[open_cells] -= np.log1p(-((h >> np.uint64(11)).astype(np.float64) * 2.0**-53))
        near = time[open_cells] <= reach[owner[open_cells]]
        open_cells, h = open_cells[near], mix(h[near])
        place = owner[open_cells] * size + (h % np.uint64(size)).astype(np.int64)
        rank = time[open_cells].astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(best, place, rank << np.uint64(32) | h >> np.uint64(32))
    best = best.reshape(-1, size)
    for i in np.flatnonzero((best == empty).any(1) & (count > 0)):  # a coordinate was missed: throw this set's darts further
        best[i] = _until_full(cell[owner == i], size)
    return best


def _until_full(cell: np.ndarray, size: int) -> np.ndarray:
    """One set's signature, throwing darts until no coordinate can still change."""
    best = np.full(size, 2**64 - 1, np.uint64)
    time, dart = np.zeros(len(cell)), np.uint64(0)
    while True:
        dart += np.uint64(1)
        h = mix(cell + dart * np.uint64(0xD1342543DE82EF95))
        time -= np.log1p(-((h >> np.uint64(11)).astype(np.float64) * 2.0**-53))
        h = mix(h)
        rank = time.astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(best, (h % np.uint64(size)).astype(np.int64), rank << np.uint64(32) | h >> np.uint64(32))
        worst = np.uint64(best.max() >> np.uint64(32))
        if worst < 2**32 - 1 and time.min() > np.uint32(worst).view(np.float32):
            return best


def parities(members: np.ndarray, words: int = 16) -> np.ndarray:
    """Whether an odd number of the set's members falls on each of 64 * `words` places.

    Every place where two sets differ holds a member that only one of them has,
    so they differ in at least as many members as places.
    """
    return np.packbits(np.bincount(members % (64 * words), minlength=64 * words).astype(np.uint8) & 1).view(np.int64)


def may_be_similar(one: Column, other: Column, similarity: float, words: int = 16) -> Column:
    """Whether the sizes and parities of two sets allow a Jaccard similarity of `similarity`; never false for such sets."""
    apart = sum((F.bit_count(one["parity"][i].bitwiseXOR(other["parity"][i])) for i in range(words)), F.lit(0))
    return apart <= (one["size"] + other["size"]) * ((1 - similarity) / (1 + similarity)) + 1e-6


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8,
    bands: int = 32, rows: int = 7, row: str | None = None,
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `similarity` or more.

    Returns (row_number, doc_id, class_id, class_size, kept), one row for each
    row of `docs`: class_id is the smallest key among the documents reachable
    by links and `kept` marks one row of each class, that with this key.

    Words are separated by white space and compared in lower case.  Documents
    with equal shingle sets are collapsed first.  The others meet in bands of
    their dart signatures; a pair at 0.8 is missed with a probability of 0.0006.
    Every candidate pair is checked on the full shingle sets, so no documents
    below the threshold are linked; pairs that their sizes and parities rule out
    are not formed.  Texts that are null, empty or blank link
    with nothing.  `row` may name a
    column that already numbers the rows.
    """
    send_code(docs.sparkSession)
    size = bands * rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_parts(batch.column(2), 1 << 19):
                sets = shingles([t.lower().encode() for t in texts], width)
                signs = dart_signatures(sets, None, size) & np.uint64(0xFFFFFFFF)
                band = np.zeros((len(sets), bands), np.uint64)
                for i in range(rows):
                    band = mix(band + signs[:, i::rows])
                band = mix(band + np.arange(bands, dtype=np.uint64))
                full = np.array([len(s) > 0 for s in sets], bool)
                lists = pa.array([x.view(np.int64) if f else None for x, f in zip(band, full)], pa.list_(pa.int64()))
                same = [int(mix(np.array([len(s)], np.uint64) + np.bitwise_xor.reduce(mix(s)) + s.sum()).view(np.int64)[0]) if len(s) else None for s in sets]
                short = [np.unique((s >> np.uint64(32)).astype(np.uint32)) for s in sets]
                parity = pa.array([parities(s) for s in short], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), batch.column(3).slice(a, b - a), pa.array(same, pa.int64()), lists, parity,
                     pa.array([s.tobytes() for s in short], pa.binary())],
                    ["row_number", "id", "own", "same", "bands", "parity", "shingles"],
                )

    number = F.monotonically_increasing_id()
    rows_in = docs.select(
        number.alias("row_number"), F.col(key).alias("id"), F.col(text).cast("string").alias("text"), (F.col(row) if row else number).alias("own"))
    kind, own = (rows_in.schema[c].dataType.simpleString() for c in ("id", "own"))
    made = rows_in.mapInArrow(sketch, f"row_number long, id {kind}, own {own}, same long, bands array<long>, parity array<long>, shingles binary")
    made = stored(made, "shingles")

    first = made.where("same is not null").groupBy("same").agg(F.min("row_number").alias("node"))
    sets = made.join(first.select(F.col("node").alias("row_number")), "row_number", "left_semi")
    met = sets.select(F.col("row_number").alias("node"), F.explode("bands").alias("bucket"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                p, q = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                both = len(np.intersect1d(p, q, assume_unique=True))
                ok.append(both >= similarity * (len(p) + len(q) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(ok, pa.bool_()))

    def verify(pairs: DataFrame) -> DataFrame:
        one, other = (made.select(F.col("row_number").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
        if min(similarity, 1) > 0:  # a smaller set than this cannot be similar enough
            one, other = (d.withColumn(f"n{x}", F.length(f"s{x}")) for d, x in ((one, "a"), (other, "b")))
        both = pairs.join(one, "a").join(other, "b").where(
            F.least("na", "nb") >= F.lit(similarity) * F.greatest("na", "nb"))
        return both.select("a", "b", "sa", "sb").mapInArrow(check, "a long, b long")

    traits = made.select(F.col("row_number").alias("node"), F.struct((F.length("shingles") / 4).alias("size"), "parity").alias("trait"))
    groups = linked_groups(met, verify, traits, lambda a, b: may_be_similar(a, b, similarity)).withColumnRenamed("component", "root")
    placed = made.select("row_number", "id", "own", "same").join(first, "same", "left").join(groups, "node", "left")
    placed = stored(placed.select("row_number", "id", "own", F.coalesce("root", "node", "row_number").alias("root")), "classes")
    best = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_number")).alias("best"), F.count("*").alias("class_size"))
    return placed.join(best, "root").select(
        F.col("own").alias("row_number"), F.col("id").alias("doc_id"), F.col("best.id").alias("class_id"), "class_size",
        (F.col("row_number") == F.col("best.row_number")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one document of each near-duplicate group, all columns unchanged."""
    rows, number = identified(docs)
    plain = rows.select(F.col(number).alias("row_number"), F.col(key).alias("key"), F.col(text).alias("text"))
    gone = near_duplicates(plain, "key", "text", row="row_number", **options).where("not kept").select(F.col("row_number").alias(number))
    stays = rows.join(gone, number, "left_anti").dropDuplicates([number])  # rows equal in all columns count as one
    return stays.select(*[F.col(f"`{c}`") for c in docs.columns])
