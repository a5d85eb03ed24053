"""A full build as one lazy plan: landed feeds -> raw -> staging -> final.

Every landed row forms one batch with one ingestion instant and no marks, so
the final tables are a pure function of the landing zone.  Reports built on
these frames are planned end to end by Catalyst: columns a report does not
use (file paths, audit columns) are pruned down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import layers
from tallyhouse.sources import feeds


@dataclass
class FinalTables:
    sales: DataFrame
    ads: DataFrame
    stints: DataFrame


def raw_sales(landed: DataFrame, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
    return layers.with_audit(landed, layers.SALES_COLUMNS, run_ts)


def raw_dsp(landed: DataFrame, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
    return layers.with_audit(landed, layers.ADS_COLUMNS, run_ts)


def raw_reps(landed: DataFrame, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
    return layers.with_audit(landed, layers.REPS_COLUMNS, run_ts)


def final_sales(landed: DataFrame, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
    return layers.final_sales_batch(layers.staging_sales(raw_sales(landed, run_ts)))


def final_dsp(landed: DataFrame, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
    return layers.final_dsp_batch(layers.staging_dsp(raw_dsp(landed, run_ts)))


def final_reps(landed: DataFrame, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
    return layers.final_reps_batch(layers.staging_reps(raw_reps(landed, run_ts)))


def final_tables(spark: SparkSession, folder: str, run_ts: dt.datetime = layers.DEFAULT_RUN_TS) -> FinalTables:
    """Final sales, ads and stints of a full build over the feed tables in `folder`."""
    return FinalTables(
        sales=final_sales(feeds.read_feed_as_landed(spark, folder, feeds.SALES_FEED), run_ts),
        ads=final_dsp(feeds.read_feed_as_landed(spark, folder, feeds.DSP_FEED), run_ts),
        stints=final_reps(feeds.read_feed_as_landed(spark, folder, feeds.CRM_FEED), run_ts),
    )
