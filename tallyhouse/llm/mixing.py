"""Mix document sources to target weights with exact block quotas for every output shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.work import free_name, identified, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Targets for the sources in `sizes` (source, source_size): together 100% of all words.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on repeating.
    A target stops at `most` times its source's size; what it can't use is
    shared among the others by weight.  With the sources sorted by size per
    weight, the capped ones come first, so one pass of running sums finds the
    common level of the rest.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    everything = Window.partitionBy()
    filled = Window.orderBy("ratio", "weight", F.col("source").cast("binary"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    leveled = weighed.withColumn("ratio", most * F.col("source_size") / F.col("weight")).withColumn("level", level)
    free = F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))
    common = F.coalesce(F.min(free).over(everything)["level"], F.lit(0.0))
    return leveled.select("source", "source_size", F.least((most * F.col("source_size")).cast("double"), common * F.col("weight")).alias("target"))


def split_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """`blocks` with the output shard of each, 0 to 2**levels - 1.

    At each node of a binary tree the node's blocks are put in a random order
    and the first half goes left.  What each source sends left is therefore one
    draw of the multivariate hypergeometric distribution, and the quotas of
    both halves add up exactly to the node's.
    """
    out = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        chance = F.xxhash64("source", "block", "copy", F.lit(seed), F.lit(level))
        place = F.row_number().over(node.orderBy(chance, "source", "block", "copy"))
        out = out.withColumn("right", (2 * place > F.count("*").over(node) + 1).cast("int"))
        out = out.withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    return out


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", blocks: int = 64, levels: int = 4,
    seed: int = 7, row: str | None = None,
) -> DataFrame:
    """Choose how often each document enters a mix whose sources meet target word counts.

    Returns (row_number, doc_id, size, source, source_size, target, taken,
    shards), one row for each row of `docs`; `shards` lists the output shard of
    each copy and `taken` is size times the number of copies, at most three.
    Null texts have size 0 and, like all texts without words, no copies.
    `row` may name a
    column that already numbers the rows.

    Each source is dealt into `blocks` disjoint blocks by a hash of its keys, a
    random permutation that reruns repeat.  Whole blocks are taken as often as
    the target holds them; in the one block where it ends, documents are taken
    while at least half of their words still fit.  The tree of `split_quotas`
    shares the blocks among 2**levels output shards.  Only sizes and keys are
    shuffled, and the words of a source are summed by block first.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    rows = docs.select(
        number.alias("row_number"), F.monotonically_increasing_id().alias("own"), F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(key), F.col(text), F.lit(seed)).alias("chance"),
    ).withColumn("block", F.pmod("chance", F.lit(blocks)).cast("int"))
    rows = stored(rows, "sizes")

    sums = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    plan = sums.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    rest = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce(F.sum("words").over(before), F.lit(0))
    plan = plan.withColumn("room", rest).withColumn("copies", F.col("whole") + (F.col("room") > 0).cast("int"))
    copies = plan.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    dealt = split_quotas(copies, levels, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
    plan = stored(_join_block(plan, dealt, "left"), "quotas")

    inside = Window.partitionBy("source", "block").orderBy("chance", "doc_id", "own").rowsBetween(Window.unboundedPreceding, -1)
    edge = plan.where("room > 0 and room < words").select("source", "block", "room")
    cut = _join_block(rows, edge, "inner").withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    late = cut.where(F.col("start") + F.col("size") / 2 > F.col("room")).select("own", F.lit(1).alias("late"))
    placed = _join_block(rows, plan, "inner").join(late, "own", "left")
    times = F.when(F.col("size") > 0, F.col("copies") - F.coalesce("late", F.lit(0))).otherwise(0)
    shards = F.coalesce(F.slice(F.col("dealt.shard"), F.lit(1), times), F.array().cast("array<int>"))
    return placed.select("row_number", "doc_id", "size", "source", "source_size", "target", (F.col("size") * times).alias("taken"), shards.alias("shards"))


def _join_block(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on source and block, where a null source equals a null source."""
    other = right.withColumnRenamed("source", "_source").withColumnRenamed("block", "_block")
    same: Column = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return left.join(other, same, how).drop("_source", "_block")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, **options) -> DataFrame:
    """The mix itself: `docs` with each document as often as it is taken, shard by shard in random order.

    All columns are unchanged.  Copies of one document are equal rows.
    """
    rows, number = identified(docs)
    plain = rows.select(F.col(number).alias("row_number"), F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("source"))
    plan = mix_sources(plain, "key", "text", "source", seed=seed, row="row_number", **options).where("taken > 0")
    shard, chance = free_name(docs, "shard"), free_name(docs, "chance")
    # rows equal in all columns are joined once, with the copies of all of them
    taken = plan.groupBy(F.col("row_number").alias(number)).agg(F.flatten(F.collect_list("shards")).alias(shard))
    mixed = rows.join(taken, number).dropDuplicates([number]).withColumn(shard, F.explode(shard)).withColumn(chance, F.xxhash64(F.lit(seed), number, shard))
    return mixed.repartition(shard, F.pmod(chance, F.lit(64))).sortWithinPartitions(shard, chance).select(*[F.col(f"`{c}`") for c in docs.columns])
