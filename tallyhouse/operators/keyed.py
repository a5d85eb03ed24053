"""Keyed operators: newest version per key, delete+insert upsert, load marks.

These implement the incremental model of the warehouse on plain Parquet:
append-only history tables, current-state tables kept by keyed upsert, and
high-water marks read back from the targets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Descending, NULLs-last ordering on each column in turn (NaN sorts above numbers)."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by `order`, each column descending, NULLs last.

    NULL keys form one group, as in SQL window partitions.  `row_number() == 1`
    over the key is planned by Spark with a partial top-1 (WindowGroupLimit)
    before the shuffle, so a hot key ships at most one row per map task.
    """
    rank_col = "__version_rank"
    w = Window.partitionBy(*keys).orderBy(*newest_first(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def kept(target: DataFrame, named: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `target` whose key isn't in `named`, which may repeat keys."""
    return target.join(named.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], named: DataFrame | None = None) -> DataFrame:
    """Delete+insert: rows of `target` whose key is in `batch` are replaced by the batch's.

    Keys absent from the batch are kept.  Keys compare with plain equality, so a
    NULL key never matches and such rows accumulate, as a SQL delete would leave
    them.  The result has the target's column order.  `named` may hold the
    batch's keys, repeated or not, where they are cheaper to read than the batch.
    """
    return kept(target, batch if named is None else named, keys).unionByName(batch.select(*target.columns))


def high_water_mark(df: DataFrame, column: str):
    """Largest value of `column` (None for an empty table): a run's starting mark."""
    return df.agg(F.max(column).alias("mark")).first()["mark"]


def newer_than(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly after the mark; everything when there is no mark.

    The mark is a literal, so on a partition column the filter prunes
    directories and on a data column it reaches the Parquet row-group filter.
    """
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark))
