"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import linked_groups
from tallyhouse.llm.hashing import MULTIPLIER, SpanHasher, mix, slabs, word_hashes
from tallyhouse.llm.work import send_code, stored


def normal(line: str) -> str:
    """Lower case with single spaces."""
    return " ".join(line.lower().split())


#: Smallest size of a line in characters, and the width of the runs by which such lines meet. An edit spoils as many runs
#: as a run is wide, so short lines need short runs; in long lines only long runs are rare enough.
RUNS = [(10, 3), (20, 4), (32, 6), (64, 10), (128, 16)]
#: Lines from this size on have SimHashes; in shorter ones a few words decide too many of the bits.
LONG = 96
SIMS = ["sim0", "sim1", "sim2", "sim3"]
MARKS = np.array([c > 32 and not chr(c).isalnum() for c in range(128)])


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Per line a hash of its words in order; lines without words get zeros."""
    words, first, _ = word_hashes(lines)
    count = np.diff(first)
    some = count > 0
    exact = np.zeros(len(lines), np.uint64)
    if some.any():
        start = first[:-1][some]
        place = (np.arange(len(words)) - np.repeat(start, count[some])).astype(np.uint64)
        exact[some] = mix(np.add.reduceat(mix(words + place * MULTIPLIER), start) + count[some].astype(np.uint64))
    return exact


def characters(lines: list[str]) -> np.ndarray:
    """The code points of all lines, each line between two line feeds."""
    return np.frombuffer("".join(f"\n{x}\n" for x in lines).encode("utf-32-le", "surrogatepass"), np.uint32)


def meeting_places(lines: list[str], similarity: float = 0.8, draws: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in which lines of an edit similarity of `similarity` meet, as (line, bucket), by line.

    Each draw orders all runs of characters at random and takes the line's
    first, so two lines agree in a draw as often as their runs do.  Lines of
    less than ten characters can differ in one edit at most: they meet in what
    is left after one deletion, without exception at 0.8 or more.
    """
    size = np.array([len(x) for x in lines], np.int64)
    factor = mix(np.arange(1, draws + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)
    tiny = np.flatnonzero((size > 0) & (size < RUNS[0][0]))
    rests = [sorted({lines[i], *(lines[i][:k] + lines[i][k + 1 :] for k in range(size[i]))}) for i in tiny]
    owner = [np.repeat(tiny, [len(r) for r in rests])]
    data = characters([x for r in rests for x in r])
    end = np.cumsum([len(x) + 2 for r in rests for x in r], dtype=np.int64)
    bucket = [SpanHasher(data)(np.concatenate([[0], end[:-1]]).astype(np.int64), end) if len(end) else np.zeros(0, np.uint64)]
    for (least, width), (most, _) in zip(RUNS, [*RUNS[1:], (np.inf, 0)]):
        which = np.flatnonzero((size >= int(similarity * least)) & (size >= width) & (size < most))
        if not len(which):
            continue
        data = characters([lines[i] for i in which])
        end = np.cumsum(size[which] + 2)
        whole = np.ones(len(data), bool)
        for k in range(1, width):
            whole[end - k] = False
        start = np.flatnonzero(whole)
        runs = SpanHasher(data)(start, start + width)
        first = np.searchsorted(start, end - size[which] - 2)
        for k in range(draws):
            owner.append(which)
            bucket.append(mix(np.minimum.reduceat(runs * factor[k], first) + np.uint64(width * draws + k)))
    owner, bucket = np.concatenate(owner), np.concatenate(bucket)
    order = np.argsort(owner, kind="stable")
    return owner[order], bucket[order]


def simhashes(lines: list[str], places: int = 512) -> np.ndarray:
    """SimHashes of 256 bits over runs of three characters, as rows of four numbers.

    Runs are counted in `places` places, and each bit is the side of a random
    plane on which these counts lie.  Punctuation is left out, or lines with
    marks between all words would share no runs with the same lines without.
    """
    data = characters(lines)
    owner = np.repeat(np.arange(len(lines)), [len(x) + 2 for x in lines])
    kept = ~((data < 128) & MARKS[np.minimum(data, 127)])
    data, owner = data[kept].astype(np.uint64), owner[kept][2:]
    runs = mix((data[:-2] * MULTIPLIER + data[1:-1]) * MULTIPLIER + data[2:]) % np.uint64(places)
    counts = np.bincount(owner * places + runs.astype(np.int64), minlength=len(lines) * places).reshape(-1, places)
    planes = np.unpackbits(mix(np.arange(1, 4 * places + 1, dtype=np.uint64) * MULTIPLIER).view(np.uint8)).reshape(places, 256)
    return np.packbits(counts.astype(np.float32) @ (planes * np.float32(2) - 1) > 0, axis=1).view(np.int64)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = 80, similarity: float = 0.8,
) -> DataFrame:
    """Keep one occurrence of every group of equal or nearly equal lines of the corpus.

    Returns (doc_id, n_lines, n_removed, text), one row for each row of `docs`,
    the remaining lines in order.  Lines are compared in lower case with single
    spaces.  Two lines are linked if their edit distance is at most
    1 - `similarity` of the longer line; a group is what such links connect.
    Lines meet by the runs of characters they share, and pairs of long lines
    whose SimHashes differ in more than `distance` of 256 bits are left out:
    where a fifth of a line is replaced word by word, fewer differ.  The
    occurrence with the smallest key stays, the first within a document; a null key comes last.
    Blank lines stay.  Null texts count as empty.  Repeated rows are treated
    alike.
    """
    send_code(docs.sparkSession)
    told = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(told).alias("print"), told.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for a, b in slabs(texts):
                lines = [t.lower().split("\n") for t in texts[a:b]]
                exact = line_hashes([x.encode() for text in lines for x in text])
                count = [len(x) for x in lines]
                which = np.repeat(np.arange(a, b), count)
                place = np.concatenate([np.arange(n) for n in count])
                real = np.flatnonzero(exact)
                keys = [batch.column(c).take(pa.array(which[real])) for c in (0, 1)]
                flat = [x for text in lines for x in text]
                flat = [normal(flat[i]) for i in real]
                owner, bucket = meeting_places(flat, similarity)
                buckets = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(flat) + 1)).astype(np.int32), bucket.view(np.int64))
                size = np.array([len(x) for x in flat], np.int32)
                long = np.flatnonzero(size >= LONG)
                sims = np.zeros((len(flat), 4), np.int64)
                if len(long):
                    sims[long] = simhashes([flat[i] for i in long])
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(place[real].astype(np.int32)), pa.array(exact[real].view(np.int64)), pa.array(size), *map(pa.array, sims.T.copy()), buckets],
                    ["doc_id", "print", "place", "line", "size", *SIMS, "buckets"],
                )

    sims = ", ".join(f"{x} long" for x in SIMS)
    lines = stored(rows.mapInArrow(fingerprint, f"doc_id {kind}, print long, place int, line long, size int, {sims}, buckets array<long>"), "lines")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "print", "place")
    kinds = stored(lines.groupBy("line").agg(F.min(first).alias("first"), *[F.min(x).alias(x) for x in ("size", *SIMS)]), "distinct-lines")
    members = lines.select(F.col("line").alias("node"), F.explode("buckets").alias("bucket")).distinct()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                split, wanted = text.as_py().split("\n"), wanted.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["line"] for w in wanted], pa.int64()), pa.array([normal(split[w["place"]]) for w in wanted], pa.string())], ["line", "words"])

    trait = F.struct("size", *SIMS)

    def close(one: Column, other: Column) -> Column:
        """Whether sizes and SimHashes allow a link."""
        apart = sum((F.bit_count(one[x].bitwiseXOR(other[x])) for x in SIMS), F.lit(0))
        least, most = F.least(one["size"], other["size"]), F.greatest(one["size"], other["size"])
        return (least >= similarity * most - 1e-6) & ((least < LONG) | (apart <= distance))

    def verify(pairs: DataFrame) -> DataFrame:
        one, other = (kinds.select(F.col("line").alias(x), F.col("first").alias(f"first_{x}"), trait.alias(f"trait_{x}")) for x in "ab")
        near = pairs.join(one, "a").join(other, "b").where(close(F.col("trait_a"), F.col("trait_b"))).select("a", "b", "first_a", "first_b")
        near = stored(near, "near-lines")
        ends = near.select(F.col("a").alias("line"), F.col("first_a").alias("first")).unionByName(near.select(F.col("b").alias("line"), F.col("first_b").alias("first"))).distinct()
        asked = ends.groupBy(F.col("first.doc_id").alias("_doc_id"), F.col("first.print").alias("_print")).agg(F.collect_list(F.struct(F.col("first.place").alias("place"), "line")).alias("wanted"))
        texts = rows.join(asked, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("print") == F.col("_print")))
        words = stored(texts.select("text", "wanted").mapInArrow(pick, "line long, words string").dropDuplicates(["line"]), "line-texts")
        one, other = (words.select(F.col("line").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
        both = near.select("a", "b").join(one, "a").join(other, "b")
        edits = f"cast(floor({1 - similarity + 1e-9}D * greatest(length(words_a), length(words_b))) as int)"
        return both.where(F.expr(f"levenshtein(words_a, words_b, {edits}) >= 0")).select("a", "b")

    groups = linked_groups(members, verify, kinds.select(F.col("line").alias("node"), trait.alias("trait")), close).withColumnRenamed("node", "line")
    rooted = kinds.join(groups, "line", "left").select("line", "first", F.coalesce("component", "line").alias("root"))
    winners = rooted.groupBy("root").agg(F.min("first").alias("stays"))
    fate = rooted.join(winners, "root").select("line", "stays")
    gone = lines.join(fate, "line").where(~F.struct(F.col("doc_id").isNull(), "doc_id", "print", "place").eqNullSafe(F.col("stays")))
    gone = gone.groupBy(F.col("doc_id").alias("_doc_id"), F.col("print").alias("_print")).agg(F.collect_set("place").alias("gone"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                split, places = text.split("\n"), set(places or ())
                total.append(len(split))
                removed.append(len(places))
                kept.append("\n".join(x for i, x in enumerate(split) if i not in places) if places else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_removed", "text"])

    marked = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("print") == F.col("_print")), "left")
    return marked.select("doc_id", "text", "gone").mapInArrow(rebuild, f"doc_id {kind}, n_lines long, n_removed long, text string")
