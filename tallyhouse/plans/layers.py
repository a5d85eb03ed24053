"""Raw, staging and final layers of the three feeds as DataFrame transforms.

Each function takes the batch it processes and returns the rows to append
(raw, staging) or the current-state table (final).  Storage, marks and the
order of runs live in `tallyhouse.plans.warehouse`; here is only the data
logic, so the same code serves a full build, a daily run and a replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    click_through_rate,
    default_if_blank,
    to_float32,
    to_int32,
    try_date,
    try_timestamp_ntz,
)
from tallyhouse.operators.keyed import latest_per_key

# Delivered columns of each feed, in landing order.
SALES_COLUMNS = ["transaction_id", "product_id", "rep_id", "date", "revenue"]
ADS_COLUMNS = ["ad_id", "brand", "product_id", "timestamp", "impressions", "clicks"]
REPS_COLUMNS = ["rep_id", "rep_name", "team", "region", "start_date", "end_date"]
AUDIT_COLUMNS = ["filename", "part_created", "ingestion_timestamp"]

# Default ingestion instant of a full build.
DEFAULT_RUN_TS = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)

# Business keys per layer.
SALES_KEY = ["sales_transaction_id"]
ADS_KEY = ["advertisement_id"]
STINT_KEY = ["sales_representative_id", "sales_rep_start_date"]


def day_instant(day: dt.date) -> dt.datetime:
    """Ingestion instant of a scheduled daily run: that day's midnight UTC."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- raw


def with_audit(landed: DataFrame, delivered: list[str], run_ts: dt.datetime) -> DataFrame:
    """Raw rows: delivered columns unchanged plus filename, load day and run instant.

    `landed` must carry `filename` (the landed file path) and `part_created`.
    Repeated rows and NULLs are kept; nothing is typed yet.
    """
    return landed.select(
        *delivered,
        F.col("filename"),
        F.col("part_created"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp"),
    )


# ---------------------------------------------------------------- staging


def _run_keys(keys: list[str], per_run: bool) -> list[str]:
    """Dedup keys; with `per_run` every load day (one scheduled run each) keeps its own winner."""
    return keys + (["part_created"] if per_run else [])


def staging_sales(raw_batch: DataFrame, carry: dict[str, str] | None = None, per_run: bool = False) -> DataFrame:
    """Typed, renamed sales; one row per transaction id in the batch.

    The newest ingestion wins; ties go to the later load day and then to the
    delivered product, rep, date and revenue, each descending with NULLs last.
    Invalid rows stay (validation happens in the final layer).  `carry` maps
    delivered columns to extra output names kept beside the staged ones.
    """
    winners = latest_per_key(
        raw_batch,
        _run_keys(["transaction_id"], per_run),
        ["ingestion_timestamp", "part_created", "product_id", "rep_id", "date", "revenue", "filename"],
    )
    return winners.select(
        F.col("transaction_id").alias("sales_transaction_id"),
        F.col("product_id"),
        F.col("rep_id").alias("sales_representative_id"),
        try_date("date").alias("sales_transaction_date"),
        to_float32("revenue").alias("revenue_per_sales"),
        F.col("filename").alias("source_filename"),
        F.col("ingestion_timestamp"),
        F.col("part_created"),
        *[F.col(src).alias(out) for src, out in (carry or {}).items()],
    )


def staging_dsp(raw_batch: DataFrame, per_run: bool = False) -> DataFrame:
    """Typed, renamed ad records with lower-cased brands; one row per ad id in the batch."""
    winners = latest_per_key(
        raw_batch,
        _run_keys(["ad_id"], per_run),
        ["ingestion_timestamp", "part_created", "brand", "product_id", "timestamp", "impressions", "clicks",
         "filename"],
    )
    return winners.select(
        F.col("ad_id").alias("advertisement_id"),
        F.lower("brand").alias("brand"),
        F.col("product_id"),
        try_timestamp_ntz("timestamp").alias("advertisement_timestamp"),
        to_int32("impressions").alias("advertisment_impression"),
        to_int32("clicks").alias("user_clicks_on_ad"),
        F.col("filename").alias("source_filename"),
        F.col("ingestion_timestamp"),
        F.col("part_created"),
    )


def staging_reps(raw_batch: DataFrame, per_run: bool = False) -> DataFrame:
    """Typed, renamed rep stints; one row per (rep id, parsed start date) in the batch.

    An empty or NULL region becomes 'Unknown'; a region of spaces is kept.
    """
    parsed = raw_batch.withColumn("__start", try_date("start_date"))
    winners = latest_per_key(
        parsed,
        _run_keys(["rep_id", "__start"], per_run),
        ["ingestion_timestamp", "part_created", "rep_name", "team", "region", "start_date", "end_date",
         "filename"],
    )
    return winners.select(
        F.col("rep_id").alias("sales_representative_id"),
        F.col("rep_name").alias("sales_representative_name"),
        F.col("team").alias("sales_representative_team"),
        default_if_blank("region").alias("sales_representative_region"),
        F.col("__start").alias("sales_rep_start_date"),
        try_date("end_date").alias("sales_rep_end_date"),
        F.col("filename").alias("source_filename"),
        F.col("ingestion_timestamp"),
        F.col("part_created"),
    )


# ---------------------------------------------------------------- final


def valid_sales(staged: DataFrame) -> DataFrame:
    """Staged sales with an id, a sale date and a revenue."""
    return staged.dropna(subset=["sales_transaction_id", "sales_transaction_date"]).where(F.col("revenue_per_sales").isNotNull())


def valid_ads(staged: DataFrame) -> DataFrame:
    """Staged ads with an id, a time and both counts."""
    return staged.dropna(subset=["advertisement_id", "advertisement_timestamp", "advertisment_impression", "user_clicks_on_ad"])


def final_sales_batch(staged: DataFrame, carry: list[str] | None = None, once: bool = False) -> DataFrame:
    """Valid staged sales, newest per id, with calendar year and month.

    Valid means id, sale date and revenue are non-NULL; zero, negative and NaN
    revenue and the empty id pass.  `once` says that `staged` holds each id
    once, so that no newest version has to be found.
    """
    valid = valid_sales(staged)
    newest = valid if once else latest_per_key(
        valid, SALES_KEY,
        ["ingestion_timestamp", "part_created", "product_id", "sales_representative_id", "sales_transaction_date",
         "revenue_per_sales", "source_filename"],
    )
    return newest.select(
        "sales_transaction_id",
        "product_id",
        "sales_representative_id",
        "sales_transaction_date",
        F.year("sales_transaction_date").cast("long").alias("sales_year"),
        F.month("sales_transaction_date").cast("long").alias("sales_month"),
        "revenue_per_sales",
        "source_filename",
        "ingestion_timestamp",
        "part_created",
        *(carry or []),
    )


def final_dsp_batch(staged: DataFrame, once: bool = False) -> DataFrame:
    """Valid staged ads, newest per id (`once`: `staged` holds each id once), with the click-through rate."""
    valid = valid_ads(staged)
    newest = valid if once else latest_per_key(
        valid, ADS_KEY,
        ["ingestion_timestamp", "part_created", "brand", "product_id", "advertisement_timestamp",
         "advertisment_impression", "user_clicks_on_ad", "source_filename"],
    )
    return newest.select(
        "advertisement_id",
        "brand",
        "product_id",
        "advertisement_timestamp",
        "advertisment_impression",
        "user_clicks_on_ad",
        click_through_rate("user_clicks_on_ad", "advertisment_impression").alias("click_through_rate"),
        "source_filename",
        "ingestion_timestamp",
        "part_created",
    )


def final_reps_batch(staged: DataFrame, once: bool = False) -> DataFrame:
    """Current stints of the batch with the overlap flag.

    The flag is true when the rep has a later stint in this batch and this
    stint is open or ends after its own start (the formula compares with its
    own start, not the next one); it is never NULL.  `once` says that `staged`
    holds each stint once.
    """
    valid = staged.where(F.col("sales_rep_start_date").isNotNull())
    newest = valid if once else latest_per_key(
        valid, STINT_KEY,
        ["ingestion_timestamp", "part_created", "sales_representative_name", "sales_representative_team",
         "sales_representative_region", "sales_rep_end_date", "source_filename"],
    )
    w = Window.partitionBy("sales_representative_id").orderBy("sales_rep_start_date")
    next_start = F.lead("sales_rep_start_date").over(w)
    flag = F.when(
        next_start.isNotNull()
        & (F.col("sales_rep_end_date").isNull() | (F.col("sales_rep_end_date") > F.col("sales_rep_start_date"))),
        F.lit(True),
    ).otherwise(F.lit(False))
    return newest.select(
        "sales_representative_id",
        "sales_representative_name",
        "sales_representative_team",
        "sales_representative_region",
        "sales_rep_start_date",
        "sales_rep_end_date",
        flag.alias("is_team_overlapping"),
        "ingestion_timestamp",
    )
