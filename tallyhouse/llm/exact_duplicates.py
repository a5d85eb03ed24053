"""Exact duplicate texts, with frequent texts found first and handled without a shuffle."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import identified, send_code, stored


def frequent_digests(digests: DataFrame, counters: int = 1024) -> DataFrame:
    """(digest) of the values that may fill more than two of `counters` equal parts of the rows.

    Every task keeps a Misra-Gries summary of at most `counters` values: a
    batch's counts are added, then the next largest count is taken off all and
    what falls to zero is forgotten.  A summary's count is never above the true
    one and at most rows / counters below it.  Only values whose summed counts
    reach rows / counters are returned, so there are never more than `counters`.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            kept = kept.add(batch["digest"].map(bytes).value_counts(), fill_value=0).nlargest(counters + 1)
            if len(kept) > counters:
                kept = kept - kept.iloc[-1]
                kept = kept[kept > 0]
        yield pd.DataFrame({"digest": kept.index.to_numpy(object), "n": kept.to_numpy("int64")})

    least = max(2.0, digests.count() / counters)
    partial = digests.select("digest").mapInPandas(summarise, "digest binary, n long")
    return partial.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("digest")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1024, row: str | None = None) -> DataFrame:
    """Group rows whose texts are identical after lower-casing the letters A to Z.

    Returns (row_number, doc_id, keep_id, group_size, kept, text_sha256), one
    row for each row of `docs`.  The row with the largest key stays; of rows
    that repeat this key one stays, and a null key is the smallest.  Null texts
    count as empty, and all empty texts are equal.  `row` may name a
    column that already numbers the rows.

    Frequent digests are counted where they lie and their winners, at most
    `counters` rows, are broadcast; only the other digests are shuffled, and
    none of those can fill more than two of `counters` parts of the rows.
    """
    send_code(docs.sparkSession)
    number = F.col(row) if row else F.monotonically_increasing_id()
    plain = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = stored(docs.select(number.alias("row_number"), F.col(key).alias("id"), F.unhex(F.sha2(plain, 256)).alias("digest")), "digests")
    frequent = F.broadcast(stored(frequent_digests(rows, counters), "frequent"))
    best, size = F.max(F.struct("id", "row_number")).alias("best"), F.count("*").alias("group_size")
    winners = stored(rows.join(frequent, "digest", "left_semi").groupBy("digest").agg(best, size), "winners")
    hot = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(frequent, "digest", "left_anti")
    rest = rest.join(rest.groupBy("digest").agg(best, size), "digest")
    return hot.unionByName(rest).select(
        "row_number", F.col("id").alias("doc_id"), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row_number") == F.col("best.row_number")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, all columns unchanged."""
    rows, number = identified(docs)
    plain = rows.select(F.col(number).alias("row_number"), F.col(key).alias("key"), F.col(text).alias("text"))
    gone = exact_duplicates(plain, "key", "text", row="row_number").where("not kept").select(F.col("row_number").alias(number))
    stays = rows.join(gone, number, "left_anti").dropDuplicates([number])  # rows equal in all columns count as one
    return stays.select(*[F.col(f"`{c}`") for c in docs.columns])
