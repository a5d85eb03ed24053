"""Streaming jobs reach the same state as their batch counterparts."""

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import replay
from tallyhouse.sources import feeds

from tests.frames import diff_rows


def test_stream_ingest_holds_every_landed_row_once(spark, sf001):
    raw = jobs.streaming_landing_ingest(spark, sf001)
    feed = feeds.read_table(spark, sf001, feeds.SALES_FEED)
    cols = ["transaction_id", "product_id", "rep_id", "date", "revenue", "part_created"]
    assert diff_rows([tuple(r) for r in raw.select(*cols).collect()],
                     [tuple(r) for r in feed.select(*cols).collect()]) == []


def test_stream_ad_totals_equal_current_ads(spark, sf001):
    got = jobs.streaming_daily_ad_totals(spark, sf001)
    landed = feeds.read_feed_as_landed(spark, sf001, feeds.DSP_FEED)
    current = replay.final_ads_state(replay.staged_ads_history(landed))
    want = current.groupBy("product_id", F.col("advertisement_timestamp").cast("date").alias("ad_date")).agg(
        F.sum(F.col("advertisment_impression").cast("long")).alias("total_impressions"),
        F.sum(F.col("user_clicks_on_ad").cast("long")).alias("total_clicks"),
        F.count(F.lit(1)).alias("ads"),
    )
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def test_stream_pairs_meet_the_window(spark, sf001):
    pairs = jobs.streaming_attribution_join(spark, sf001)
    bad = pairs.where(
        (F.col("advertisement_timestamp") > F.col("sales_transaction_date").cast("timestamp_ntz"))
        | (F.col("sales_transaction_date").cast("timestamp_ntz")
           > F.col("advertisement_timestamp") + F.make_dt_interval(F.lit(7)))
    )
    assert pairs.count() > 0 and bad.count() == 0
