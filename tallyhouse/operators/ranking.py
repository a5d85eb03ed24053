"""Rank with gaps inside very large groups, without one task per group.

`rank() OVER (PARTITION BY g ORDER BY ...)` sends a whole group to one task.
For a product holding a large share of all rows that task becomes the job.
Here a rank is computed as 1 + the number of rows of the group ordered
strictly before the row:

1. rows are counted per distinct (group, order values) - a partial hash
   aggregate, so equal rows are combined before any shuffle;
2. the distinct combinations are cut into buckets that follow the ordering
   (the calendar day of the leading order value); a per-(group, bucket) total
   gives every bucket its offset with a window over a table of
   groups x days, never over rows;
3. inside a bucket a running sum over the distinct combinations gives the
   position; offset + position is the rank;
4. the ranks are joined back to the rows on a 64-bit hash of (group, order
   values), with the exact NULL-safe comparison as a residual check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small


def _bucket(c: Column) -> Column:
    """Coarse key that is monotone in the value: calendar day for times and dates."""
    return F.unix_date(c.cast("date"))


def ranks_by_group(
    df: DataFrame,
    group: str,
    lead: str,
    follow: str,
    asc_name: str,
    desc_name: str,
    weight: str | None = None,
) -> DataFrame:
    """Add two gap ranks per `group`:

    * `asc_name`: ordered by `lead` ascending with NULLs last, then `follow` ascending;
    * `desc_name`: ordered by `lead` descending with NULLs last, then `follow` descending.

    NULL groups form one group.  `follow` must be non-NULL.  Equal order values
    share a rank.  Results equal Spark's `rank()` over the same window.  With
    `weight`, each row stands for that many rows (copies made later, e.g. by a
    fan-out join), so ranks can be computed before the copies exist.
    """
    g, t, d = "__g", "__t", "__d"
    n = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    counts = df.groupBy(F.col(group).alias(g), F.col(lead).alias(t), F.col(follow).alias(d)).agg(n.alias("__n"))
    # bucket: NULL lead values sort last in both directions and are then
    # ordered by `follow`, so their bucket follows `follow`'s day.
    counts = counts.withColumn("__tnull", F.col(t).isNull()).withColumn(
        "__b", F.when(F.col(t).isNull(), _bucket(F.col(d))).otherwise(_bucket(F.col(t)))
    )
    totals = counts.groupBy(g, "__tnull", "__b").agg(F.sum("__n").alias("__bn"))
    before = Window.partitionBy(g).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn(
        "__off_asc",
        F.coalesce(F.sum("__bn").over(before.orderBy("__tnull", "__b")), F.lit(0)),
    ).withColumn(
        "__off_desc",
        F.coalesce(F.sum("__bn").over(before.orderBy(F.col("__tnull").asc(), F.col("__b").desc())), F.lit(0)),
    )
    within = Window.partitionBy(g, "__tnull", "__b")
    counts = counts.withColumn(
        "__pos_asc", F.sum("__n").over(within.orderBy(F.col(t).asc(), F.col(d).asc())) - F.col("__n")
    ).withColumn(
        "__pos_desc", F.sum("__n").over(within.orderBy(F.col(t).desc(), F.col(d).desc())) - F.col("__n")
    )
    # NULL groups are a group of their own, so every join on the group is NULL-safe
    totals = totals.withColumnRenamed(g, "__g2").withColumnRenamed("__tnull", "__tnull2").withColumnRenamed(
        "__b", "__b2"
    )
    on_bucket = (
        F.col(g).eqNullSafe(F.col("__g2")) & (F.col("__tnull") == F.col("__tnull2")) & (F.col("__b") == F.col("__b2"))
    )
    ranked = counts.join(totals, on_bucket).select(
        F.xxhash64(g, t, d).alias("__rh"), g, t, d,
        (F.col("__off_asc") + F.col("__pos_asc") + 1).cast("long").alias(asc_name),
        (F.col("__off_desc") + F.col("__pos_desc") + 1).cast("long").alias(desc_name),
    )
    ranked = broadcast_if_small(ranked)
    # Join on one 64-bit hash of the order values: one cheap key to shuffle and
    # sort.  The exact NULL-safe comparison is a residual filter, so a hash
    # collision can never pair the wrong rows.
    same = (
        _same(F.col(group), F.col(g)) & _same(F.col(lead), F.col(t)) & _same(F.col(follow), F.col(d))
    )
    keyed = df.withColumn("__h", F.xxhash64(F.col(group), F.col(lead), F.col(follow)))
    return keyed.join(ranked, (F.col("__h") == F.col("__rh")) & same, "inner").drop("__h", "__rh", g, t, d)


def _same(a: Column, b: Column) -> Column:
    """NULL-safe equality written so the planner keeps it out of the join keys."""
    return F.coalesce(a == b, a.isNull() & b.isNull())


def ranks_by_group_plain(
    df: DataFrame, group: str, lead: str, follow: str, asc_name: str, desc_name: str
) -> DataFrame:
    """Plain formulation with one window per group (for small inputs and tests)."""
    w_asc = Window.partitionBy(group).orderBy(F.col(lead).asc_nulls_last(), F.col(follow).asc())
    w_desc = Window.partitionBy(group).orderBy(F.col(lead).desc_nulls_last(), F.col(follow).desc())
    return df.withColumn(asc_name, F.rank().over(w_asc).cast("long")).withColumn(
        desc_name, F.rank().over(w_desc).cast("long")
    )
