"""Connected components, and groups of linked rows found without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import stored


def _state(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free hash of the edges, to see whether a round changed them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % F.lit(1 << 40))).first()
    return row[0], row[1] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate until every node points at its
    root.  Each step is a grouped minimum and a join, so a node with very many
    neighbours is pre-aggregated and its join partition can be split.  Nodes
    that appear in no edge are absent from the result; an empty input gives an
    empty result.
    """
    now = stored(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
        "links",
    )
    before, state = None, _state(now)
    while state != before and state[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(parent, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        now = stored(small.unionByName(parent.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def open_sides(placed: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `placed` (bucket, component, ...) to join on the bucket, so that nodes of different components meet.

    `parts` holds (bucket, component, n).  The second side lacks each bucket's
    largest component, `main` marks its rows in the first.  Rows of one
    component then meet no more often than the largest component meets the
    others, however large it is.
    """
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"))
    marked = placed.join(largest, "bucket").withColumn("main", F.col("component") == F.col("largest.component")).drop("largest")
    return marked, marked.where("not main").drop("main")


def linked_groups(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame], traits: DataFrame, possible: Callable[[Column, Column], Column], rounds: int = 2,
) -> DataFrame:
    """Components of the verified links between nodes that share a bucket.

    `members` holds (node, bucket); `verify` takes candidate pairs (a, b) and
    returns those that are really linked.  A bucket of n nodes is not expanded
    into n*n pairs: each round compares every node with one leader of the
    bucket, unless both are already in one component.  What is left after that
    are pairs of nodes in different components; once these are no more than
    four for each row of `members`, or a round finds no link, or after `rounds`
    rounds, all of them are compared, so no link between two components is missed.
    `traits` holds (node, trait), and `possible` says of two traits whether a
    link is possible at all; it must hold for every link.  Pairs that fail it
    are never formed.
    """
    counts = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = stored(members.join(counts, "bucket"), "buckets")
    size = shared.count()
    links, known, stalled = None, 0, False
    groups = shared.select("node").distinct().withColumn("component", F.col("node"))
    for turn in range(rounds + 1):
        placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = stored(placed, "placed") if turn else placed
        if turn:
            parts = placed.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
            mixed = parts.groupBy("bucket").agg(
                ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"), F.count("*").alias("k")
            ).where("k > 1")
            mixed = stored(mixed, "open-buckets")
            still = mixed.agg(F.sum("open")).first()[0] or 0
            if not still:
                break
            placed = placed.join(mixed.select("bucket"), "bucket")
            if still <= 4 * size or stalled or turn == rounds:
                # nodes may share many buckets: a pair is formed in the least of them only
                own = placed.groupBy("node").agg(F.collect_set("bucket").alias("all"))
                sides = open_sides(placed.join(own, "node").join(traits, "node"), parts)
                one, other = (side.withColumnsRenamed({"node": x, "component": f"c{x}", "all": f"all_{x}", "trait": f"trait_{x}"}) for side, x in zip(sides, "ab"))
                least = F.array_min(F.array_intersect("all_a", "all_b")) == F.col("one_bucket")
                one, other = one.withColumnRenamed("bucket", "one_bucket"), other.withColumnRenamed("bucket", "other_bucket")
                open_pair = (F.col("one_bucket") == F.col("other_bucket")) & (F.col("main") | (F.col("ca") < F.col("cb")))
                pairs = one.join(other, open_pair & possible(F.col("trait_a"), F.col("trait_b")) & least).select("a", "b")
                links = stored(links.unionByName(verify(pairs)), "verified")
                groups = connected_components(links)
                break
        order = F.struct((F.xxhash64("node", F.lit(turn)) if turn else F.col("node")).alias("order"), "node", "component")
        leader = placed.groupBy("bucket").agg(F.min(order).alias("leader"))
        pairs = placed.join(leader, "bucket").where("component != leader.component")
        pairs = pairs.select(F.col("node").alias("a"), F.col("leader.node").alias("b"))
        pairs = pairs.groupBy("a").agg(F.min("b").alias("b")) if turn == 0 else pairs.distinct()
        found = verify(pairs)
        links = stored(found if links is None else links.unionByName(found), "verified")
        stalled, known = links.count() == known, links.count()
        groups = connected_components(links)
    return groups
