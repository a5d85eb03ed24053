"""Runnable jobs: each takes a session and the folder of delivered tables.

A job reads the feed tables (`sales_feed`, `dsp_feed`, `crm_feed`,
`brand_seed`, `feed_files`) from `folder` and returns a DataFrame.  Report
jobs build the final layer of a full build as one lazy plan and report on
it; jobs that model table writes (landing, incremental runs, backfills,
streams) write under the session's shared work folder and return what they
read back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import quality
from tallyhouse.plans import analytics, attribution_model, build, editions, layers, replay, reports
from tallyhouse.plans.warehouse import FEEDS as WAREHOUSE_FEEDS
from tallyhouse.plans.warehouse import RunStopped, Warehouse
from tallyhouse.session import configure, fresh_folder
from tallyhouse.sources import delivery, feeds, tables
from tallyhouse.streaming.attribution import read_pairs, run_pairs
from tallyhouse.streaming.feeds import (
    TOTALS_SCHEMA,
    delivered_schema,
    ingest_raw,
    maintain_ad_totals,
    upsert_final_sales,
)


def _final(spark: SparkSession, folder: str) -> build.FinalTables:
    return build.final_tables(spark, folder)


def _final_sales(spark: SparkSession, folder: str) -> DataFrame:
    return build.final_sales(feeds.read_feed_as_landed(spark, folder, feeds.SALES_FEED))


def _final_ads(spark: SparkSession, folder: str) -> DataFrame:
    return build.final_dsp(feeds.read_feed_as_landed(spark, folder, feeds.DSP_FEED))


def _final_stints(spark: SparkSession, folder: str) -> DataFrame:
    return build.final_reps(feeds.read_feed_as_landed(spark, folder, feeds.CRM_FEED))


# ---------------------------------------------------------------- standard reports


def _published(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Write `report` as the analytics table `name`, record its checks and read it back."""
    return Warehouse(spark, fresh_folder(spark, "reports")).publish_report(name, report, layers.DEFAULT_RUN_TS)


def revenue_by_rep_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per sales rep with its growth, published as a checked analytics table."""
    report = reports.revenue_by_sales_rep_with_yoy_growth(_final_sales(spark, folder))
    return _published(spark, "revenue_by_sales_rep_with_yoy_growth", report)


def revenue_by_product_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per product with its growth, published as a checked analytics table."""
    report = reports.revenue_per_product_with_yoy_growth(_final_sales(spark, folder))
    return _published(spark, "revenue_per_product_with_yoy_growth", report)


def yoy_growth_consecutive_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_per_product_with_yoy_growth(_final_sales(spark, folder), consecutive_only=True)


def ad_impact_on_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on days with ad impressions, published as an analytics table with the newest sales first."""
    t = _final(spark, folder)
    return _published(spark, "ad_impact_on_sales", reports.ad_impact_on_sales(t.sales, t.ads, t.stints))


def ad_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The attribution report, also exposed as a session view (computed on read).

    Its declared checks run on the sales behind its rows, each counted as often
    as the report repeats it, and their outcome is kept.
    """
    t = _final(spark, folder)
    rows = reports.counted_attribution(t.sales, t.ads, t.stints)
    checks = quality.run_checks(spark, rows, quality.DECLARED[quality.ATTRIBUTION_VIEW], counts="rows")
    Warehouse(spark, fresh_folder(spark, "reports")).record_report(checks, layers.DEFAULT_RUN_TS)
    view = reports.touch_attribution(t.sales, t.ads, t.stints)
    view.createOrReplaceTempView(quality.ATTRIBUTION_VIEW)
    return view


def attribution_per_sale_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attribution_per_sale_ranks(_final_sales(spark, folder), _final_ads(spark, folder))


def sales_stint_in_force(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_stint_in_force(_final_sales(spark, folder), _final_stints(spark, folder))


def ad_impact_stint_in_force(spark: SparkSession, folder: str) -> DataFrame:
    t = _final(spark, folder)
    return reports.ad_impact_stint_in_force(t.sales, t.ads, t.stints)


def attribution_stint_in_force(spark: SparkSession, folder: str) -> DataFrame:
    t = _final(spark, folder)
    return reports.attribution_stint_in_force(t.sales, t.ads, t.stints)


# ---------------------------------------------------------------- analytics


def monthly_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_by_product(_final_sales(spark, folder))


def revenue_by_team_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_team_region(sales_stint_in_force(spark, folder))


def brand_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.brand_revenue_yoy(_final_sales(spark, folder), feeds.read_table(spark, folder, feeds.BRAND_SEED))


def brand_halo_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that followed ads for the product, only ads for its brand, or none."""
    return analytics.brand_halo_sales(
        _final_sales(spark, folder), _final_ads(spark, folder), feeds.read_table(spark, folder, feeds.BRAND_SEED))


def rep_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's yearly revenue change by products gained and lost, number of sales and revenue per sale."""
    return analytics.rep_growth_drivers(_final_sales(spark, folder))


def top_products_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_by_year(_final_sales(spark, folder))


def revenue_decimal_totals(spark: SparkSession, folder: str) -> DataFrame:
    raw = build.raw_sales(feeds.read_feed_as_landed(spark, folder, feeds.SALES_FEED))
    staged = layers.staging_sales(raw, carry={"revenue": "delivered_revenue"})
    return analytics.revenue_decimal_totals(layers.final_sales_batch(staged, carry=["delivered_revenue"]))


def unknown_rep_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unknown_rep_sales(_final_sales(spark, folder), _final_stints(spark, folder))


def unattributed_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unattributed_sales_by_month(_final_sales(spark, folder), _final_ads(spark, folder))


def linear_attribution_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.linear_attribution_by_ad(_final_sales(spark, folder), _final_ads(spark, folder))


def first_last_touch_credit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_last_touch_credit(_final_sales(spark, folder), _final_ads(spark, folder))


def attribution_window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.attribution_window_sensitivity(_final_sales(spark, folder), _final_ads(spark, folder))


def product_day_ad_impact(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_day_ad_impact(_final_sales(spark, folder), _final_ads(spark, folder))


def rolling_ctr_7day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_ctr_7day(_final_ads(spark, folder))


def ad_impact_regression(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ad_impact_regression(product_day_ad_impact(spark, folder))


def revenue_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_trend_forecast(monthly_revenue_by_product(spark, folder))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_anomalies(_final_sales(spark, folder))


def rep_tenure_islands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rep_tenure_islands(_final_stints(spark, folder))


def true_stint_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.true_stint_overlaps(_final_stints(spark, folder))


def approx_distinct_sales_per_product_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_sales_per_product_day(feeds.read_table(spark, folder, feeds.SALES_FEED))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_revenue_quantiles(_final_sales(spark, folder))


def approx_top_products_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products_by_rows(feeds.read_table(spark, folder, feeds.SALES_FEED))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrival_profile(feeds.read_table(spark, folder, feeds.SALES_FEED))


def ctr_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ctr_range_violations(_final_ads(spark, folder))


def ad_brand_seed_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ad_brand_seed_mismatch(_final_ads(spark, folder), feeds.read_table(spark, folder, feeds.BRAND_SEED))


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.feed_null_profile({name: feeds.read_table(spark, folder, name) for name in feeds.FEEDS})


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    keys = {feeds.SALES_FEED: ["transaction_id"], feeds.DSP_FEED: ["ad_id"], feeds.CRM_FEED: ["rep_id", "start_date"]}
    return analytics.duplicate_delivery_report(
        {name: (feeds.read_table(spark, folder, name), k) for name, k in keys.items()}
    )


def _staged(spark: SparkSession, folder: str):
    return (
        layers.staging_sales(build.raw_sales(feeds.read_feed_as_landed(spark, folder, feeds.SALES_FEED))),
        layers.staging_dsp(build.raw_dsp(feeds.read_feed_as_landed(spark, folder, feeds.DSP_FEED))),
        layers.staging_reps(build.raw_reps(feeds.read_feed_as_landed(spark, folder, feeds.CRM_FEED))),
    )


def rejected_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows the final layer drops, written to a quarantine table and read back."""
    path = f"{fresh_folder(spark, 'quarantine')}/rejected_rows"
    tables.replace_table(spark, analytics.rejected_rows(*_staged(spark, folder)), path,
                         tables.version_tag(layers.DEFAULT_RUN_TS))
    return tables.read_current(spark, path, analytics.REJECTED_SCHEMA)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row and distinct-key counts per feed and layer of a full build."""
    staged_sales, staged_ads, staged_reps = _staged(spark, folder)
    raw = {name: feeds.read_table(spark, folder, name) for name in feeds.FEEDS}
    parts = [
        ("sales", "raw", raw[feeds.SALES_FEED], ["transaction_id"]),
        ("sales", "staging", staged_sales, ["sales_transaction_id"]),
        ("sales", "final", layers.final_sales_batch(staged_sales), ["sales_transaction_id"]),
        ("ads", "raw", raw[feeds.DSP_FEED], ["ad_id"]),
        ("ads", "staging", staged_ads, ["advertisement_id"]),
        ("ads", "final", layers.final_dsp_batch(staged_ads), ["advertisement_id"]),
        ("reps", "raw", raw[feeds.CRM_FEED], ["rep_id", "start_date"]),
        ("reps", "staging", staged_reps, layers.STINT_KEY),
        ("reps", "final", layers.final_reps_batch(staged_reps), layers.STINT_KEY),
    ]
    out = None
    for feed, layer, df, keys in parts:
        counted = analytics.key_counts(df, keys).select(
            F.lit(feed).alias("feed"), F.lit(layer).alias("layer"), "row_count", "distinct_keys"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


# ---------------------------------------------------------------- stored warehouse


def landed_warehouse(spark: SparkSession, folder: str, purpose: str, only: str | None = None) -> Warehouse:
    """A new warehouse whose landing zone holds the delivered feed tables of `folder`, or
    the feed `only`, partitioned by load day."""
    wh = Warehouse(spark, fresh_folder(spark, purpose))
    for f in [WAREHOUSE_FEEDS[only]] if only else WAREHOUSE_FEEDS.values():
        feeds.land(feeds.read_table(spark, folder, f.landing), wh.landing_root, f.landing)
    return wh


def _raw_load(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Land the feed, run the first raw load (partitions newer than the mark: all)
    and check the audit columns; returns the appended rows read back."""
    wh = landed_warehouse(spark, folder, f"raw-{feed}", feed)
    f = WAREHOUSE_FEEDS[feed]
    wh.load_raw(f, layers.DEFAULT_RUN_TS)
    wh.check_and_record(f.raw, layers.DEFAULT_RUN_TS)
    return wh.raw(f)


def raw_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """First raw load of the landed sales: every landed row with file and run instant."""
    return _raw_load(spark, folder, "sales")


def raw_dsp_load(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_load(spark, folder, "ads")


def raw_crm_load(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_load(spark, folder, "reps")


def _through(spark: SparkSession, folder: str, feed: str, final: bool) -> DataFrame:
    wh = landed_warehouse(spark, folder, f"build-{feed}", feed)
    f = WAREHOUSE_FEEDS[feed]
    wh.load_raw(f, layers.DEFAULT_RUN_TS)
    wh.stage(f, layers.DEFAULT_RUN_TS)
    if not final:
        return wh.staging(f)
    wh.finalize(f, layers.DEFAULT_RUN_TS)
    wh.check_and_record(f.final, layers.DEFAULT_RUN_TS)
    return wh.final(f)


def staging_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    return _through(spark, folder, "sales", final=False)


def staging_dsp_build(spark: SparkSession, folder: str) -> DataFrame:
    return _through(spark, folder, "ads", final=False)


def staging_crm_build(spark: SparkSession, folder: str) -> DataFrame:
    return _through(spark, folder, "reps", final=False)


def final_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _through(spark, folder, "sales", final=True)


def final_dsp_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _through(spark, folder, "ads", final=True)


def final_reps_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _through(spark, folder, "reps", final=True)


def brand_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product-to-brand lookup in the `reference_data` namespace and read it back."""
    wh = Warehouse(spark, fresh_folder(spark, "seed"))
    wh.load_brand_mapping(feeds.read_table(spark, folder, feeds.BRAND_SEED), layers.DEFAULT_RUN_TS)
    wh.check_and_record("product_brand_mapping", layers.DEFAULT_RUN_TS)
    return wh.brand_mapping()


def full_refresh_build(spark: SparkSession, folder: str) -> DataFrame:
    wh = landed_warehouse(spark, folder, "full-refresh")
    return wh.full_refresh(feeds.read_table(spark, folder, feeds.BRAND_SEED))


def quality_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 79 declared checks on a full build (every table built, none skipped)."""
    wh = landed_warehouse(spark, folder, "checks")
    wh.load_brand_mapping(feeds.read_table(spark, folder, feeds.BRAND_SEED), layers.DEFAULT_RUN_TS)
    return wh.record_report(full_build(wh).check_all(), layers.DEFAULT_RUN_TS)


def daily_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Final sales after one scheduled run per load day.

    The landed feeds are loaded into a new warehouse with the tables those
    runs leave behind - raw and staging with one folder per run, final tables
    and reports as of the last run - computed in one plan per table over the
    whole delivery history (`Warehouse.restore`, `tallyhouse.plans.replay`).
    `Warehouse.run_days` runs the same schedule run by run; tests check both
    agree.  Returns final sales read back from the warehouse.
    """
    wh = landed_warehouse(spark, folder, "daily")
    days = wh.landed_days()
    if days:
        wh.restore(days[-1])
    return wh.final(WAREHOUSE_FEEDS["sales"])


def daily_incremental_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports as published after each scheduled run, one run per load day."""
    wh = landed_warehouse(spark, folder, "editions")
    days = wh.landed_days()
    if days:
        wh.restore(days[-1])
    wh.publish_editions()
    return wh.editions()


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the last scheduled run after each of its writes in turn, restart it every
    time from the marks its tables hold, and return final sales once it completes.

    The warehouse is first brought to the state after the previous load day.
    Every restart must neither repeat nor lose a batch.
    """
    wh = landed_warehouse(spark, folder, "resume")
    days = wh.landed_days()
    if len(days) > 1:
        wh.restore(days[-2])
    last = days[-1]
    stops = 0
    while True:
        wh.stop_after_writes, wh.writes = stops + 1, 0
        try:
            wh.run(layers.day_instant(last), up_to=last)
            break
        except RunStopped:
            stops += 1
    wh.stop_after_writes = None
    return wh.final(WAREHOUSE_FEEDS["sales"])


# ---------------------------------------------------------------- CSV deliveries


def _parsed(spark: SparkSession, folder: str) -> delivery.ParsedDeliveries:
    return delivery.parse(feeds.read_table(spark, folder, feeds.FEED_FILES))


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.missing_columns(feeds.read_table(spark, folder, feeds.FEED_FILES))


def csv_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.landed_rows(_parsed(spark, folder), "sales_data_long")


def csv_ad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.landed_rows(_parsed(spark, folder), "dsp_data_long")


def csv_rep_rows(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.landed_rows(_parsed(spark, folder), "crm_data_long")


def _land_deliveries(spark: SparkSession, folder: str, root: str | None = None) -> tuple[delivery.ParsedDeliveries, str, dict[str, str]]:
    """Land each feed's deliveries on its own; returns them, the landing folder and why a feed failed.

    A day whose files hold only headers gets a partition without rows, which replaces the day's earlier rows.
    """
    parsed, root, failed = _parsed(spark, folder), root or fresh_folder(spark, "landing"), {}
    days = parsed.files.where("status = 'landed'").groupBy("feed", "load_date").agg(F.sum("rows").alias("rows"))
    empty = days.where("rows = 0 and load_date is not null").collect()  # one row per feed and load day at most
    for feed, name in delivery.LANDING_NAME.items():
        try:
            rows = delivery.landed_rows(parsed, feed).drop("file_path", "line_number")
            path = feeds.land(rows, root, name)
            for day in (r["load_date"] for r in empty if r["feed"] == feed):
                feeds.land_empty(rows, path, day)
        except Exception as error:  # reported with the feed's files; the other feeds still land
            failed[feed] = f"landing failed: {(str(error).splitlines() or [''])[0]}"
    return parsed, root, failed


def land_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every CSV delivery into its feed's load-day partition; one status row per file.

    Every written partition is read back.  Files of a feed that could not be
    written, or of a partition that came back with another schema or without
    rows, are reported as rejected with the reason.
    """
    return _file_status(spark, *_land_deliveries(spark, folder))


def _file_status(spark: SparkSession, parsed: delivery.ParsedDeliveries, root: str, failed: dict[str, str]) -> DataFrame:
    wrong = _read_back(spark, parsed, root, failed).where("not schema_matches or row_count = 0").select(
        "feed", "load_date", F.lit("partition read back with another schema or no rows").alias("problem"))
    files = parsed.files.join(F.broadcast(wrong), ["feed", "load_date"], "left")  # one row per feed and day at most
    for feed, reason in failed.items():
        files = files.withColumn("problem", F.when(F.col("feed") == feed, F.lit(reason)).otherwise(F.col("problem")))
    lost = (F.col("rows") > 0) & F.col("problem").isNotNull()
    return files.select(
        "file_path", "feed", "load_date", F.when(lost, "rejected").otherwise(F.col("status")).alias("status"),
        F.when(lost, 0).otherwise(F.col("rows")).cast("long").alias("rows"),
        F.when(lost, F.col("problem")).otherwise(F.col("reason")).alias("reason"))


LANDING_TYPES = {
    "sales_feed": {"transaction_id": "string", "product_id": "string", "rep_id": "string", "date": "string",
                   "revenue": "double"},
    "dsp_feed": {"ad_id": "string", "brand": "string", "product_id": "string", "timestamp": "string",
                 "impressions": "bigint", "clicks": "bigint"},
    "crm_feed": {c: "string" for c in ["rep_id", "rep_name", "team", "region", "start_date", "end_date"]},
}


def landing_schema_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Land the CSV deliveries, then read each written partition back and check its schema."""
    parsed, root, failed = _land_deliveries(spark, folder)
    if failed:
        raise RuntimeError("; ".join(f"{feed}: {reason}" for feed, reason in failed.items()))
    return _read_back(spark, parsed, root)


def _read_back(spark: SparkSession, parsed: delivery.ParsedDeliveries, root: str, skip=()) -> DataFrame:
    """Row count and schema check of every landed partition, feeds in `skip` left out."""
    out = None
    landed = parsed.files.where(F.col("status") == "landed").select("feed", "load_date").distinct().collect()
    for feed, name in delivery.LANDING_NAME.items():
        days = sorted({r["load_date"] for r in landed if r["feed"] == feed})
        if not days or feed in skip:
            continue
        v = delivery.verify_landing(spark, f"{root}/{name}", days, LANDING_TYPES[name]).select(
            F.lit(feed).alias("feed"), "load_date", "row_count", "schema_matches"
        )
        out = v if out is None else out.unionByName(v)
    if out is None:
        return spark.createDataFrame([], "feed string, load_date date, row_count bigint, schema_matches boolean")
    return out


# ---------------------------------------------------------------- state of the daily schedule

# Default cut-off day of the as-of jobs.
AS_OF_DAY = dt.date(2025, 2, 15)


def _landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return feeds.read_feed_as_landed(spark, folder, name)


def daily_final_sales(spark: SparkSession, folder: str, up_to: dt.date | None = None) -> DataFrame:
    """Final sales the daily runs leave, computed in one plan (see `tallyhouse.plans.replay`)."""
    return replay.final_sales_state(replay.staged_sales_history(_landed(spark, folder, feeds.SALES_FEED), up_to))


def sales_state_as_of(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DAY) -> DataFrame:
    return daily_final_sales(spark, folder, as_of)


def revenue_restatements_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """What each daily run added to and corrected in the revenue of every sales month."""
    return replay.revenue_restatements(replay.staged_sales_history(feeds.read_feed_unnamed(spark, folder, feeds.SALES_FEED)))


def forecast_inputs_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast inputs per product and load day from what was known that day, beside the revenue that followed."""
    sales, ads = (feeds.read_feed_unnamed(spark, folder, name) for name in (feeds.SALES_FEED, feeds.DSP_FEED))
    loads = sales.select("part_created").union(ads.select("part_created")).distinct().orderBy("part_created")
    return editions.forecast_inputs(
        replay.staged_sales_history(sales), replay.staged_ads_history(ads), [r[0] for r in loads.collect()])


def incremental_vs_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    landed = feeds.read_feed_unnamed(spark, folder, feeds.SALES_FEED)
    return replay.rebuild_diff(replay.final_sales_state(replay.staged_sales_history(landed)), build.final_sales(landed))


def sales_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return replay.revision_history(replay.staged_sales_history(feeds.read_feed_unnamed(spark, folder, feeds.SALES_FEED)))


def rep_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return replay.attribute_history(replay.staged_stints_history(_landed(spark, folder, feeds.CRM_FEED)))


def daily_incremental_reps_state(spark: SparkSession, folder: str) -> DataFrame:
    return replay.final_stints_state(replay.staged_stints_history(_landed(spark, folder, feeds.CRM_FEED)))


def load_state_marks(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DAY) -> DataFrame:
    """High-water marks of the nine incremental tables after the daily runs up to `as_of`."""
    parts = []
    histories = {
        "sales": (feeds.SALES_FEED, layers.SALES_COLUMNS, replay.staged_sales_history, replay.final_sales_state,
                  ("raw_sales", "staging_sales", "final_sales")),
        "ads": (feeds.DSP_FEED, layers.ADS_COLUMNS, replay.staged_ads_history, replay.final_ads_state,
                ("raw_dsp", "staging_dsp", "final_dsp")),
        "reps": (feeds.CRM_FEED, layers.REPS_COLUMNS, replay.staged_stints_history, replay.final_stints_state,
                 ("raw_sales_representative", "staging_sales_representative", "final_sales_representative")),
    }
    for feed_table, delivered, staged_fn, final_fn, names in histories.values():
        landed = feeds.read_feed_unnamed(spark, folder, feed_table)
        raw = replay.raw_as_of(landed, delivered, as_of)
        staged = staged_fn(landed, as_of)
        final = final_fn(staged)
        for name, df in zip(names, (raw, staged, final)):
            day = F.max("part_created") if "part_created" in df.columns else F.lit(None).cast("date")
            parts.append(df.agg(day.alias("part_created_mark"), F.max("ingestion_timestamp").alias("ingestion_mark"))
                         .select(F.lit(name).alias("table_name"), "part_created_mark", "ingestion_mark"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BACKFILL_DAY = dt.date(2025, 1, 1)
BACKFILL_INSTANT = dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc)


def full_build(wh: Warehouse, instant: dt.datetime = layers.DEFAULT_RUN_TS) -> Warehouse:
    """Build raw, staging and final of every feed and the reports from the whole landing zone."""
    for f in WAREHOUSE_FEEDS.values():
        wh.load_raw(f, instant, use_mark=False)
        wh.stage(f, instant)
        wh.finalize(f, instant)
    wh.build_reports(instant)
    return wh


def sales_partition_backfill(spark: SparkSession, folder: str, day: dt.date = BACKFILL_DAY,
                             instant: dt.datetime = BACKFILL_INSTANT) -> DataFrame:
    """Full build, then replay the landed sales partition of `day` with a new instant."""
    wh = full_build(landed_warehouse(spark, folder, "backfill"))
    sales = WAREHOUSE_FEEDS["sales"]
    wh.backfill(sales, f"{wh.landing(sales)}/part_created={day.isoformat()}", instant)
    return wh.final(sales)


def inbox_delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Take new CSV deliveries to current sales, on top of a warehouse built from the landed history.

    The deliveries are landed, each file's status is kept as the table
    `quality/deliveries`, and one scheduled run for each delivery day takes it through every
    layer and report.  Rejected files add nothing.  Returns final sales.
    """
    wh = full_build(landed_warehouse(spark, folder, "inbox"))
    history = wh.landed_days()
    parsed, root, failed = _land_deliveries(spark, folder, wh.landing_root)
    tables.replace_table(spark, _file_status(spark, parsed, root, failed), wh.path("quality", "deliveries"),
                         tables.version_tag(layers.DEFAULT_RUN_TS))
    for day in wh.landed_days():
        if day not in history:
            wh.run(layers.day_instant(day) + dt.timedelta(hours=12), up_to=day)
    return wh.final(WAREHOUSE_FEEDS["sales"])


# ---------------------------------------------------------------- streaming


def _two_deliveries(spark: SparkSession, folder: str, root: str, feed_names: list[str], split: dt.date):
    """Land the feeds in two deliveries (days up to `split`, then the rest) and
    yield after each, so a stream sees its input arrive over time."""
    for part in (F.col("part_created") <= F.lit(split), F.col("part_created") > F.lit(split)):
        for name in feed_names:
            feeds.land(feeds.read_table(spark, folder, name).where(part), root, name)
        yield


def streaming_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing zone as file streams into the three raw tables; a restart
    from the checkpoint picks up only files it has not seen.  Returns raw sales."""
    root = fresh_folder(spark, "stream-ingest")
    landing = f"{root}/landing"
    names = [f.landing for f in WAREHOUSE_FEEDS.values()]
    for _ in _two_deliveries(spark, folder, landing, names, AS_OF_DAY):
        for f in WAREHOUSE_FEEDS.values():
            ingest_raw(spark, f, f"{landing}/{f.landing}", f"{root}/raw/{f.raw}", f"{root}/checkpoints/{f.raw}")
    wh = Warehouse(spark, root, landing)
    return wh.raw(WAREHOUSE_FEEDS["sales"])


def streaming_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final sales kept current by a stream of sales deliveries, upserting each micro-batch."""
    root = fresh_folder(spark, "stream-sales")
    landing = f"{root}/landing"
    sales = WAREHOUSE_FEEDS["sales"]
    for _ in _two_deliveries(spark, folder, landing, [sales.landing], AS_OF_DAY):
        upsert_final_sales(spark, sales, f"{landing}/{sales.landing}", root, f"{root}/checkpoints/sales")
    return Warehouse(spark, root, landing).final(sales)


def streaming_daily_ad_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Impression and click totals per product and ad day, maintained from the ad stream."""
    root = fresh_folder(spark, "stream-ads")
    landing = f"{root}/landing"
    ads = WAREHOUSE_FEEDS["ads"]
    for _ in _two_deliveries(spark, folder, landing, [ads.landing], AS_OF_DAY):
        maintain_ad_totals(spark, ads, f"{landing}/{ads.landing}", root, f"{root}/checkpoints/ads")
    out = tables.read_current(spark, f"{root}/state/daily_ad_totals", TOTALS_SCHEMA)
    return out if out is not None else spark.createDataFrame([], TOTALS_SCHEMA)


def streaming_attribution_join(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution pairs emitted as the streams of the sale and ad feeds arrive."""
    root = fresh_folder(spark, "stream-pairs")
    landing = f"{root}/landing"
    sales, ads = WAREHOUSE_FEEDS["sales"], WAREHOUSE_FEEDS["ads"]

    for _ in _two_deliveries(spark, folder, landing, [sales.landing, ads.landing], AS_OF_DAY):
        run_pairs(spark, f"{landing}/{sales.landing}", f"{landing}/{ads.landing}", delivered_schema(sales),
                  delivered_schema(ads), f"{root}/pairs", f"{root}/checkpoints/pairs")
    return read_pairs(spark, f"{root}/pairs")


def data_driven_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per ad credited by a lag-response model fitted to daily revenue."""
    return attribution_model.data_driven_attribution(_final_sales(spark, folder), _final_ads(spark, folder))


def ad_efficiency_by_product_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per product beside its impressions, clicks, revenue per mille and CTR."""
    return analytics.ad_efficiency_by_product_year(_final_sales(spark, folder), _final_ads(spark, folder))


def team_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per team of the stint in force on the sale date, with growth."""
    return analytics.team_revenue_yoy(
        reports.sales_stint_in_force(_final_sales(spark, folder), _final_stints(spark, folder))
    )


def _with_session_settings(job):
    """Apply the session settings the jobs rely on before a job plans its query."""

    @functools.wraps(job)
    def run(spark: SparkSession, folder: str, *args, **kwargs):
        configure(spark)
        return job(spark, folder, *args, **kwargs)

    return run


for _name, _job in list(globals().items()):
    if (callable(_job) and getattr(_job, "__module__", None) == __name__ and not _name.startswith("_")
            and _name not in ("landed_warehouse", "full_build")):
        globals()[_name] = _with_session_settings(_job)
