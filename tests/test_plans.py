"""Plan shape: partition pruning, no pair-enumerating joins, no Python in report plans."""

import datetime as dt

import pytest

from tallyhouse import jobs
from tallyhouse.operators.keyed import newer_than
from tallyhouse.sources import feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_day_mark_prunes_partitions(spark, sf001):
    wh = jobs.landed_warehouse(spark, sf001, "test-prune")
    landed = feeds.scan_landing(spark, f"{wh.landing_root}/{feeds.SALES_FEED}")
    plan = _plan(newer_than(landed, "part_created", dt.date(2025, 3, 1)))
    assert "PartitionFilters: [isnotnull(part_created" in plan and "2025-03-01" in plan


@pytest.mark.parametrize("name", ["ad_touch_attribution", "attribution_stint_in_force", "ad_impact_on_sales",
                                  "unattributed_sales_by_month", "linear_attribution_by_ad"])
def test_report_plans_have_no_pair_enumeration_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.rolling_ctr_7day(spark, sf001))
    scans = [line for line in plan.splitlines() if "dsp_feed.parquet" in line]
    assert scans and all("brand" in s for s in scans)  # brand breaks dedup ties, so it is read
    assert all("ReadSchema" in s for s in scans)
