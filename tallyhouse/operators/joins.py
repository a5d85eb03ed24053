"""Joins with a size check, interval (lookback) joins and in-force lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Broadcast a side only when Catalyst's size estimate, an upper bound for the
# filter/project/aggregate/window plans passed here, is below this many bytes.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, from file sizes and the plan shape."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when its estimated size is within `limit`.

    Beyond the limit, or when no estimate is available, the plan is left
    alone: Spark shuffles both sides (sort-merge join, with AQE splitting
    skewed partitions) unless AQE measures the finished shuffle of a side
    below its own broadcast bound.
    """
    try:
        size = estimated_bytes(df)
    except Exception:  # no plan statistics available: let Spark decide at run time
        return df
    return F.broadcast(df) if size <= limit else df


def lookback_join(
    sales: DataFrame,
    ads: DataFrame,
    sale_day: str,
    ad_time: str,
    keys: Sequence[str],
    days: int = 7,
    how: str = "left",
) -> DataFrame:
    """Pair each sale with the ads of the same key whose time t satisfies
    t <= midnight(sale day) <= t + `days` days (both ends inclusive).

    A plain join on the key alone tests every sale against every ad of the key,
    which is quadratic for a popular product.  Instead each sale gets the time
    bucket floor(epoch_day / days) of its day, and each ad is copied into every
    bucket its window reaches (at most two); the equi-join on (key, bucket)
    keeps the exact condition as a residual filter.  A sale lives in one bucket,
    so every pair is produced once and left-join semantics hold.
    """
    width = max(int(days), 1)
    bucket = "__lookback_bucket"
    sale_midnight = F.col(sale_day).cast("timestamp_ntz")
    s = sales.withColumn(bucket, F.floor(F.unix_date(F.col(sale_day)) / width))
    t = F.col(ad_time)
    # first and last sale day whose midnight falls in [t, t + days]
    first_day = F.when(t == t.cast("date").cast("timestamp_ntz"), F.unix_date(t.cast("date"))).otherwise(
        F.unix_date(t.cast("date")) + 1
    )
    last_day = F.unix_date(t.cast("date")) + width
    a = ads.where(t.isNotNull()).withColumn(
        bucket, F.explode(F.sequence(F.floor(first_day / width), F.floor(last_day / width)))
    )
    cond = [s[k] == a[k] for k in keys] + [
        s[bucket] == a[bucket],
        a[ad_time] <= sale_midnight,
        sale_midnight <= a[ad_time] + F.make_dt_interval(F.lit(days)),
    ]
    joined = s.alias("s").join(a.alias("a"), cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined.select(*[F.col(f"s.{c}") for c in sales.columns])
    sale_cols = [F.col(f"s.{c}") for c in sales.columns]
    ad_cols = [F.col(f"a.{c}") for c in ads.columns if c not in keys]
    return joined.select(*sale_cols, *ad_cols)


def in_force_segments(stints: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Cut each key's stints into disjoint day ranges [seg_start, seg_end) and,
    per range, the stint in force: the one with the latest start among those
    with start <= day <= end (end NULL = open).

    The work runs on the small stint table; a fact row then matches at most one
    segment, so no per-row deduplication is needed after the lookup join.
    Open-ended segments have seg_end NULL.
    """
    bounds = (
        stints.where(F.col(start).isNotNull())
        .select(F.col(key).alias("__k"), F.col(start).alias("__b"))
        .unionByName(
            stints.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))).select(
                F.col(key).alias("__k"), F.date_add(F.col(end), 1).alias("__b")
            )
        )
        .distinct()
    )
    w = Window.partitionBy("__k").orderBy("__b")
    segs = bounds.withColumn("__e", F.lead("__b").over(w))
    covering = segs.join(
        stints.where(F.col(start).isNotNull()).select(
            F.col(key).alias("__k"), F.col(start).alias("__s"), F.col(end).alias("__end")
        ),
        on="__k",
    ).where(
        (F.col("__s") <= F.col("__b")) & (F.col("__end").isNull() | (F.col("__b") <= F.col("__end")))
    )
    chosen = covering.groupBy("__k", "__b", "__e").agg(F.max("__s").alias("__s"))
    return chosen.select(
        F.col("__k").alias(key), F.col("__b").alias("seg_start"), F.col("__e").alias("seg_end"),
        F.col("__s").alias(start),
    )


def attach_in_force(
    facts: DataFrame, fact_key: str, fact_day: str, stints: DataFrame, key: str, start: str, end: str,
    stint_columns: Sequence[str] | dict[str, str],
) -> DataFrame:
    """Left-join each fact row to the stint of its key in force on its day.

    The latest start wins when several stints are in force; rows with no stint
    in force (unknown or NULL key, gaps) get NULL stint columns.
    `stint_columns` names the stint columns to add, or maps them to output
    names.  The segment side is broadcast when its size estimate allows.
    """
    names = dict(stint_columns) if isinstance(stint_columns, dict) else {c: c for c in stint_columns}
    segs = in_force_segments(stints, key, start, end)
    extra = [c for c in names if c not in (key, start)]
    chosen = segs.join(stints.where(F.col(start).isNotNull()).select(key, start, *extra), on=[key, start])
    chosen = broadcast_if_small(chosen.select(
        F.col(key).alias("__sk"), "seg_start", "seg_end", *[F.col(c).alias(f"__st_{c}") for c in names]
    ))
    cond = (
        (F.col(fact_key) == F.col("__sk"))
        & (F.col("seg_start") <= F.col(fact_day))
        & (F.col("seg_end").isNull() | (F.col(fact_day) < F.col("seg_end")))
    )
    joined = facts.join(chosen, cond, "left")
    return joined.select(
        *[facts[c] for c in facts.columns], *[F.col(f"__st_{c}").alias(out) for c, out in names.items()]
    )


def covered_ranges(events: DataFrame, keys: Sequence[str], time: str, days: int = 7) -> DataFrame:
    """(keys, first_day, last_day): the days whose midnight m satisfies t <= m <= t + `days` days for an event time t.

    The ranges of a key are merged where they overlap or touch, so they are
    disjoint and a day lies in at most one.  Events without a time or a key have none.
    A key has two windows a day at most after duplicates are dropped, however many events.
    """
    day = F.to_date(time)
    first = F.date_add(day, (F.col(time) > day.cast("timestamp_ntz")).cast("int"))
    known = events.dropna(subset=[*keys, time])
    windows = known.select(*keys, first.alias("first_day"), F.date_add(day, days).alias("last_day")).distinct()
    order = Window.partitionBy(*keys).orderBy("first_day", "last_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_day") > F.date_add(reached, 1), F.lit(True)).cast("int")
    return windows.withColumn("range", apart).withColumn("range", F.sum("range").over(order)).groupBy(*keys, "range").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("range")
