"""The state day-by-day scheduled runs produce, computed in one distributed plan.

A scheduled run on load day d takes exactly the partition landed on d (the
raw mark is the previous day loaded), stages it on its own (one winner per
key among that day's rows, ingestion instant = d 00:00 UTC) and upserts the
valid winners into the final table.  Hence, for any schedule up to day K:

* raw      = every landed row of days <= K, stamped with its day's instant;
* staging  = the per-(key, day) winners;
* final    = per key, the winner of the latest day whose winner is valid
             (a day whose winners are all invalid changes nothing);
* stints   = per (rep, start), the version of the latest day that delivered
             it, with the overlap flag computed among that day's stints only.

Computing this as windows over (key, day) instead of replaying the runs one
by one gives the same rows with one shuffle per layer, whatever the number
of days.  `tallyhouse.plans.warehouse.Warehouse.run_days` is the stored,
incremental form of the same schedule; tests check that both agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.plans import layers


def raw_as_of(landed: DataFrame, delivered: list[str], up_to: dt.date | None = None) -> DataFrame:
    """Raw rows after the runs up to `up_to`: each row stamped with its load day's instant."""
    if up_to is not None:
        landed = landed.where(F.col("part_created") <= F.lit(up_to))
    return landed.select(
        *delivered, "filename", "part_created",
        F.timestamp_seconds(F.unix_date("part_created").cast("long") * 86400).alias("ingestion_timestamp"),
    )


def staged_sales_history(landed: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    """Staging sales after the daily runs: one winner per (transaction id, load day)."""
    raw = raw_as_of(landed, layers.SALES_COLUMNS, up_to)
    return _per_day(raw, layers.staging_sales)


def staged_ads_history(landed: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    raw = raw_as_of(landed, layers.ADS_COLUMNS, up_to)
    return _per_day(raw, layers.staging_dsp)


def staged_stints_history(landed: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    raw = raw_as_of(landed, layers.REPS_COLUMNS, up_to)
    return _per_day(raw, layers.staging_reps)


def _per_day(raw: DataFrame, stage) -> DataFrame:
    # Every row of one load day shares that day's instant, so keeping one
    # winner per (key, instant) stages each day on its own, in one pass.
    return stage(raw, per_run=True)


def final_sales_state(staged: DataFrame) -> DataFrame:
    """Final sales after the runs: per id, the latest day's winner if valid."""
    return layers.final_sales_batch(staged)


def final_ads_state(staged: DataFrame) -> DataFrame:
    return layers.final_dsp_batch(staged)


def final_stints_state(staged: DataFrame) -> DataFrame:
    """Final stints after the runs: flags computed per day's batch, latest day wins.

    Stints with a NULL rep id never match an upsert, so every day's version of
    them stays, as the stored runs leave them.
    """
    valid = staged.where(F.col("sales_rep_start_date").isNotNull())
    w = Window.partitionBy("part_created", "sales_representative_id").orderBy("sales_rep_start_date")
    next_start = F.lead("sales_rep_start_date").over(w)
    flagged = valid.withColumn(
        "is_team_overlapping",
        F.when(next_start.isNotNull() & (F.col("sales_rep_end_date").isNull()
                                         | (F.col("sales_rep_end_date") > F.col("sales_rep_start_date"))),
               F.lit(True)).otherwise(F.lit(False)),
    )
    known = latest_per_key(flagged.where(F.col("sales_representative_id").isNotNull()), layers.STINT_KEY,
                           ["ingestion_timestamp"])
    unkeyed = flagged.where(F.col("sales_representative_id").isNull())
    cols = ["sales_representative_id", "sales_representative_name", "sales_representative_team",
            "sales_representative_region", "sales_rep_start_date", "sales_rep_end_date", "is_team_overlapping",
            "ingestion_timestamp"]
    return known.select(*cols).unionByName(unkeyed.select(*cols))


def revision_history(staged: DataFrame) -> DataFrame:
    """Per transaction id staged in two or more runs: versions, first and last load
    and revenue, and which fields changed across the versions."""
    fields = ["product_id", "sales_representative_id", "sales_transaction_date", "revenue_per_sales"]
    g = staged.where(F.col("sales_transaction_id").isNotNull()).groupBy("sales_transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("part_created").alias("first_load"),
        F.max("part_created").alias("last_load"),
        F.min_by("revenue_per_sales", "ingestion_timestamp").alias("first_revenue"),
        F.max_by("revenue_per_sales", "ingestion_timestamp").alias("last_revenue"),
        # a struct keeps NULL as a value of its own; comparing treats NaN as equal to NaN
        *[(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"__varies_{c}") for c in fields],
    ).where(F.col("versions") >= 2)
    changed = F.concat_ws(",", *[F.when(F.col(f"__varies_{c}"), F.lit(c)) for c in fields])
    return g.select("sales_transaction_id", F.col("versions").cast("long"), "first_load", "last_load",
                    "first_revenue", "last_revenue", changed.alias("changed_fields"))


def attribute_history(staged_stints: DataFrame) -> DataFrame:
    """Validity-dated versions of each stint's name, team, region and end date."""
    attrs = ["sales_representative_name", "sales_representative_team", "sales_representative_region",
             "sales_rep_end_date"]
    s = staged_stints.where(F.col("sales_rep_start_date").isNotNull())
    w = Window.partitionBy(*layers.STINT_KEY).orderBy("ingestion_timestamp")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.row_number().over(w) == 1
    changes = s.withColumn("__keep", first | ~same).where(F.col("__keep"))
    w2 = Window.partitionBy(*layers.STINT_KEY).orderBy("ingestion_timestamp")
    return changes.select(
        "sales_representative_id", "sales_rep_start_date",
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp").over(w2).alias("valid_to"),
        *attrs,
    )


def rebuild_diff(incremental: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Sales whose final state differs between daily loading and a full rebuild."""
    i = incremental.select("sales_transaction_id", *[F.col(c).alias(f"i_{c}") for c in
                           ["product_id", "sales_representative_id", "sales_transaction_date", "revenue_per_sales"]],
                           F.lit(True).alias("in_incremental"))
    r = rebuild.select("sales_transaction_id", *[F.col(c).alias(f"r_{c}") for c in
                       ["product_id", "sales_representative_id", "sales_transaction_date", "revenue_per_sales"]],
                       F.lit(True).alias("in_rebuild"))
    j = i.join(r, "sales_transaction_id", "full_outer")
    same = F.lit(True)
    for c in ["product_id", "sales_representative_id", "sales_transaction_date", "revenue_per_sales"]:
        same = same & F.col(f"i_{c}").eqNullSafe(F.col(f"r_{c}"))
    both = F.col("in_incremental").isNotNull() & F.col("in_rebuild").isNotNull()
    return j.where(~both | ~same).select(
        "sales_transaction_id",
        F.coalesce("in_incremental", F.lit(False)).alias("in_incremental"),
        F.coalesce("in_rebuild", F.lit(False)).alias("in_rebuild"),
        F.col("i_sales_transaction_date").alias("incremental_date"),
        F.col("r_sales_transaction_date").alias("rebuild_date"),
        F.col("i_revenue_per_sales").alias("incremental_revenue"),
        F.col("r_revenue_per_sales").alias("rebuild_revenue"),
    )


def revenue_restatements(staged: DataFrame) -> DataFrame:
    """How each run changed the revenue of every sales month: new sales apart from corrections.

    Every valid staged sale replaces its id's version of an earlier run.  Its
    old value leaves the old sale month and its new value enters the new one,
    and a month's closing revenue is the running sum of these changes.  NaN and
    infinite revenue counts 0.
    """
    revenue = F.col("revenue_per_sales").cast("double")
    named = staged.where("sales_transaction_id is not null and sales_transaction_date is not null and revenue_per_sales is not null")
    valid = named.select(
        "sales_transaction_id", F.col("part_created").alias("run_day"), F.trunc("sales_transaction_date", "month").alias("month"),
        F.when(F.abs(revenue) < float("inf"), revenue).otherwise(0.0).alias("revenue"))
    earlier = Window.partitionBy("sales_transaction_id").orderBy("run_day")
    both = valid.withColumn("old_month", F.lag("month").over(earlier)).withColumn("old_revenue", F.lag("revenue").over(earlier))
    new, stays, none = F.col("old_month").isNull(), F.col("old_month") == F.col("month"), F.lit(0.0)

    def effect(month, is_new, added, before, after):
        return F.struct(month.alias("month"), is_new.cast("long").alias("new_sales"), added.alias("new_revenue"),
                        (~is_new).cast("long").alias("corrected_sales"), before.alias("revenue_before"), after.alias("revenue_after"))

    value = F.col("revenue")
    enters = effect(F.col("month"), new, F.when(new, value).otherwise(0.0), F.when(stays, F.col("old_revenue")).otherwise(0.0),
                    F.when(new, 0.0).otherwise(value))
    leaves = effect(F.col("old_month"), F.lit(False), none, F.col("old_revenue"), none)
    effects = both.select("run_day", F.explode(F.when(new | stays, F.array(enters)).otherwise(F.array(enters, leaves))).alias("e"))
    sums = effects.groupBy("run_day", "e.month").agg(*[
        F.sum(f"e.{c}").alias(c) for c in ("new_sales", "new_revenue", "corrected_sales", "revenue_before", "revenue_after")])
    closing = F.sum(F.col("new_revenue") - F.col("revenue_before") + F.col("revenue_after")).over(
        Window.partitionBy("month").orderBy("run_day"))
    return sums.select(
        "run_day", F.year("month").cast("long").alias("sales_year"), F.month("month").cast("long").alias("sales_month"), "new_sales",
        "new_revenue", "corrected_sales", "revenue_before", "revenue_after", closing.alias("closing_revenue"))
