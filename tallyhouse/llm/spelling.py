"""Group spelling variants: words one letter apart, found with bit sets over the vocabulary."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import send_code, stored

RUN = r"[A-Za-zÀ-ÿ]+"


def word_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in `text`, with only A to Z lower-cased."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(plain, F.lit(RUN), 0)


class PositionIndex:
    """Which words of a block have a given letter at a given place, as one bit set for each place and letter.

    The words have `length` letters or one more.
    """

    def __init__(self, words: list[str], length: int):
        letters = np.frombuffer("".join(w.ljust(length + 1, "\0") for w in words).encode("utf-32-le"), np.uint32)
        letters = letters.reshape(len(words), length + 1)
        self.length, self.alphabet = length, np.unique(letters)
        self.width = -(-len(words) // 64)
        self.slices = np.zeros((length + 1, len(self.alphabet) + 1, self.width), np.uint64)  # the last letter is in no word
        for place in range(length + 1):
            codes = np.searchsorted(self.alphabet, letters[:, place])
            for code in np.unique(codes):
                self.slices[place, code] = self._bits(codes == code)
        self.all, self.long = self._bits(letters[:, length] >= 0), self._bits(letters[:, length] != 0)

    def _bits(self, flags: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(flags, (0, self.width * 64 - len(flags))), bitorder="little").view(np.uint64)

    def near(self, words: list[str], head: int, same_head: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in `words`, place in the index) of words one replaced or one inserted letter apart.

        `words` have `length` letters.  Only pairs that agree on the first
        `head` letters are returned, or with `same_head` false only the others.
        After i letters, `exact` holds the words that begin with them, `replaced`
        those with one other letter among them, and `longer` those with one more.
        """
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), self.length)
        codes = np.searchsorted(self.alphabet, letters).clip(max=len(self.alphabet) - 1)
        codes[self.alphabet[codes] != letters] = len(self.alphabet)
        exact = np.tile(self.all, (len(words), 1))
        replaced, longer, begins = np.zeros_like(exact), np.zeros_like(exact), exact
        for i in range(self.length):
            here, next_place = self.slices[i][codes[:, i]], self.slices[i + 1][codes[:, i]]
            replaced = replaced & here | exact & ~here
            longer = (longer | exact) & next_place
            exact = exact & here
            if i + 1 == head:
                begins = exact
        found = replaced & ~self.long | (longer | exact) & self.long
        found &= begins if same_head else ~begins
        word, cell = np.nonzero(found)
        bits = np.unpackbits(found[word, cell].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(bits)
        return word[at], cell[at] * 64 + bit


def near_words(vocabulary: DataFrame, block: int = 8192) -> DataFrame:
    """(word, n, near, near_n): all pairs of different words one inserted, deleted or replaced letter apart, both ways.

    `vocabulary` holds distinct non-empty words and their counts (word, n).  Of two near
    words, either the first half of the shorter one's letters is the same in
    both or the second half is, so only words that share a half are compared.
    Words are put into blocks by that half; a half that more than `block`
    words share is dealt over several blocks, each with a part of its words in
    the index and all of them as queries.
    """
    send_code(vocabulary.sparkSession)
    size = F.length("word")
    halves = []
    for longer in (False, True):
        length = size - int(longer)  # of the shorter word of the pair
        head = F.floor(length / 2).cast("int")
        halves += [F.struct(length.alias("length"), F.lit(True).alias("head"), F.substring(F.col("word"), F.lit(1), head).alias("half")),
                   F.struct(length.alias("length"), F.lit(False).alias("head"), F.expr(f"right(word, length(word) - {int(longer)} - floor((length(word) - {int(longer)}) / 2))").alias("half"))]
    entries = vocabulary.select("word", "n", F.explode(F.array(*halves)).alias("at")).select("word", "n", "at.*").where("length > 0")
    sizes = entries.groupBy("length", "head", "half").agg(F.count("*").alias("size"))
    blocks = sizes.groupBy("length", "head").agg(F.ceil(F.sum("size") / block).alias("blocks"))  # one row for each word length
    large = sizes.where(F.col("size") > block).withColumn("parts", F.ceil(F.col("size") / block).cast("int")).drop("size")
    dealt = entries.join(large, ["length", "head", "half"], "left").join(F.broadcast(blocks), ["length", "head"])
    parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.select(
        "word", "n", "length", "head", F.pmod(F.xxhash64("half"), F.col("blocks")).alias("block"),
        F.pmod(F.xxhash64("word"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))

    def compare(group: pa.Table) -> pa.Table:
        length, head = group["length"][0].as_py(), group["head"][0].as_py()
        words, n = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
        indexed = np.flatnonzero(group["own"].to_numpy() == group["part"].to_numpy())
        short = np.flatnonzero(np.fromiter(map(len, words), np.int64, len(words)) == length)
        asked, met = [short[:0]], [short[:0]]
        if len(indexed) and len(short):
            index = PositionIndex(words[indexed].tolist(), length)
            step = max(1, (1 << 17) // index.width)
            for a in range(0, len(short), step):
                some = short[a : a + step]
                word, other = index.near(words[some].tolist(), length // 2, head)
                asked.append(some[word])
                met.append(indexed[other])
        a, b = np.concatenate(asked), np.concatenate(met)
        longer = np.fromiter((len(w) > length for w in words[b]), bool, len(b))  # pairs of equal length are met from both sides
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        return pa.table({"word": pa.array(words[a], pa.string()), "n": n[a], "near": pa.array(words[b], pa.string()), "near_n": n[b]})

    return dealt.groupBy("length", "head", "block", "part").applyInArrow(compare, "word string, n long, near string, near_n long")


def spelling_variants(vocabulary: DataFrame, times: int = 2, block: int = 8192) -> DataFrame:
    """The more frequent spelling of each word, and the word at the end of that chain.

    `vocabulary` holds distinct non-empty words and their counts (word, n).  A word's form
    is its near word of the largest count, ties to the smaller word, if that
    count is at least `times` its own.  Returns (word, form, root, n, n_near,
    form_n), one row for each word; without a form a word is its own root.
    """
    near = near_words(vocabulary, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    joined = vocabulary.join(near, "word", "left")
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    words = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["near"].alias("form"), (-form["less"]).alias("form_n")), "forms")

    # Counts grow along a chain of forms, so it ends; each round doubles how far a word looks ahead.
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return words.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_forms(words: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """`spelling_variants` of the words in `words` (word, one row for each occurrence).

    Words of fewer than `letters` letters or `least` occurrences are left out, null words too.
    """
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return spelling_variants(stored(counts, "vocabulary"))
