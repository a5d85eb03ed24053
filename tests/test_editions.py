"""Report editions equal the reports of the tables each run leaves behind."""

import os

import pytest

from tallyhouse import jobs
from tallyhouse.plans import editions, replay, reports
from tallyhouse.sources import feeds

from tests.conftest import data_root
from tests.frames import diff_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_edition_equals_the_reports_after_its_run(spark, folder):
    path = os.path.join(data_root(), folder)
    found = jobs.daily_incremental_run_reports(spark, path).cache()
    landed = [feeds.read_feed_as_landed(spark, path, name) for name in feeds.FEEDS]
    days = sorted({r[0] for feed in landed for r in feed.select("part_created").distinct().collect()})
    assert {r[0] for r in found.select("run_day").distinct().collect()} <= set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        sales = replay.final_sales_state(replay.staged_sales_history(landed[0], day)).cache()
        ads = replay.final_ads_state(replay.staged_ads_history(landed[1], day)).cache()
        stints = replay.final_stints_state(replay.staged_stints_history(landed[2], day)).cache()
        expected = {
            "revenue_by_rep_yoy": reports.revenue_by_sales_rep_with_yoy_growth(sales),
            "revenue_by_product_yoy": reports.revenue_per_product_with_yoy_growth(sales),
            "ad_impact_on_sales": reports.ad_impact_on_sales(sales, ads, stints),
            "ad_touch_attribution": reports.touch_attribution(sales, ads, stints),
        }
        for name, report in expected.items():
            edition = found.where((found.run_day == day) & (found.report == name)).select(*report.columns)
            assert diff_rows(edition.collect(), report.collect(), rel=1e-6) == [], (day, name)
    found.unpersist()


def test_published_editions_are_kept_and_only_missing_ones_added(spark, sf001):
    wh = jobs.landed_warehouse(spark, sf001, "kept-editions")
    days = wh.landed_days()
    wh.restore(days[1])
    wh.publish_editions()
    first, writes = wh.editions().where("report <> 'ad_touch_attribution'").collect(), wh.writes
    wh.publish_editions()
    assert wh.writes == writes
    wh.run_days(days[2:3])
    wh.publish_editions()
    after = wh.editions().where("report <> 'ad_touch_attribution'").cache()
    assert diff_rows(after.where(after.run_day <= days[1]).collect(), first) == []
    name = next(iter(editions.MAKERS))
    current = wh.report(name)
    newest = after.where((after.run_day == days[2]) & (after.report == editions.SHORT_NAMES[name]))
    assert diff_rows(newest.select(*current.columns).collect(), current.collect()) == []
    after.unpersist()
