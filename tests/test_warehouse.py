"""Stored runs: marks, restarts, idle reruns, stale instants, backfills, and
agreement with the one-plan form of the daily schedule."""

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import quality
from tallyhouse.plans import build, layers, replay
from tallyhouse.plans.warehouse import FEEDS, RunStopped, StaleRunError, Warehouse
from tallyhouse.sources import feeds, tables

from tests.frames import diff_rows

SALES_COLS = ["sales_transaction_id", "product_id", "sales_representative_id", "sales_transaction_date",
              "sales_year", "sales_month", "revenue_per_sales", "ingestion_timestamp", "part_created"]
STINT_COLS = ["sales_representative_id", "sales_representative_name", "sales_representative_team",
              "sales_representative_region", "sales_rep_start_date", "sales_rep_end_date", "is_team_overlapping",
              "ingestion_timestamp"]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def schedule(spark, sf001):
    """A warehouse after the runs of its first four load days, and these days."""
    wh = jobs.landed_warehouse(spark, sf001, "test-days")
    days = wh.landed_days()[:4]
    wh.run_days(days)
    return wh, days


def test_stored_runs_equal_one_plan_state(spark, sf001, schedule):
    wh, days = schedule
    landed = feeds.read_feed_as_landed(spark, sf001, feeds.SALES_FEED)
    want = replay.final_sales_state(replay.staged_sales_history(landed, days[-1]))
    assert diff_rows(_rows(wh.final(FEEDS["sales"]), SALES_COLS), _rows(want, SALES_COLS)) == []
    crm = feeds.read_feed_as_landed(spark, sf001, feeds.CRM_FEED)
    want_stints = replay.final_stints_state(replay.staged_stints_history(crm, days[-1]))
    assert diff_rows(_rows(wh.final(FEEDS["reps"]), STINT_COLS), _rows(want_stints, STINT_COLS)) == []
    # staging holds one row per id and run
    staged = wh.staging(FEEDS["sales"])
    assert staged.count() == staged.select("sales_transaction_id", "ingestion_timestamp").distinct().count()


def test_idle_rerun_changes_nothing_and_stale_instant_rejected(spark, schedule):
    wh, days = schedule
    before = wh.marks().collect()
    wh.run(layers.day_instant(days[-1]), up_to=days[-1])
    assert wh.marks().collect() == before
    with pytest.raises(StaleRunError):
        wh.run(layers.day_instant(days[0]), up_to=days[0])


def test_idle_run_starts_no_job(spark, schedule):
    wh, days = schedule
    later = layers.day_instant(days[-1]) + dt.timedelta(hours=5)
    spark.sparkContext.setJobGroup("idle", "a run without news")
    try:
        wh.run(later, up_to=days[-1])
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("idle")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_upsert_rewrites_only_the_parts_its_keys_fall_into(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "id string, n long"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    kind = frame([]).schema
    want = {f"k{i}": i for i in range(200)}
    assert tables.upsert_keyed(spark, frame(list(want.items())), path, kind, ["id"], "1", count=16)
    before = tables.parts(spark, path)
    assert len(before) == 16
    change = {"k3": -3, "new": 7}
    assert tables.upsert_keyed(spark, frame(list(change.items())), path, kind, ["id"], "2")
    after = tables.parts(spark, path)
    moved = {p for p in after if after[p] != before[p]}
    assert 1 <= len(moved) <= 2 and after.keys() == before.keys()
    assert dict(map(tuple, tables.read_keyed(spark, path, kind).collect())) == want | change
    assert dict(map(tuple, tables.read_keyed(spark, path, kind, before="2").collect())) == want
    # the same version again changes nothing, an empty batch only moves the mark, null keys pile up
    assert not tables.upsert_keyed(spark, frame([("k1", 0)]), path, kind, ["id"], "2")
    assert tables.upsert_keyed(spark, frame([]), path, kind, ["id"], "3")
    assert tables.parts(spark, path) == after and tables.tags(spark, path) == ["1", "2", "3"]
    for tag in "45":
        tables.upsert_keyed(spark, frame([(None, 1)]), path, kind, ["id"], tag)
    assert tables.read_keyed(spark, path, kind).where("id is null").count() == 2
    # a whole version starts afresh, in parts of its own
    tables.replace_keyed(spark, frame([("k1", 1)]), path, ["id"], "6", count=4)
    assert tables.read_keyed(spark, path, kind).collect() == [("k1", 1)]


def test_restart_after_every_write_reaches_the_same_state(spark, sf001, schedule):
    _, days = schedule
    wh = jobs.landed_warehouse(spark, sf001, "test-restart")
    for day in days[:3]:
        stop = 1
        while True:
            wh.stop_after_writes, wh.writes = stop, 0
            try:
                wh.run(layers.day_instant(day), up_to=day)
                break
            except RunStopped:
                stop += 1
    wh.stop_after_writes = None
    ref = jobs.landed_warehouse(spark, sf001, "test-straight")
    ref.run_days(days[:3])
    for f in FEEDS.values():
        assert wh.raw(f).count() == ref.raw(f).count()
        assert wh.staging(f).count() == ref.staging(f).count()
    assert diff_rows(_rows(wh.final(FEEDS["sales"]), SALES_COLS), _rows(ref.final(FEEDS["sales"]), SALES_COLS)) == []


def test_backfill_replays_a_partition(spark, sf001):
    out = jobs.sales_partition_backfill(spark, sf001)
    replayed = out.where("ingestion_timestamp = timestamp'2025-04-02 00:00:00+00:00'")
    assert replayed.count() > 0
    assert out.count() == out.select("sales_transaction_id").distinct().count()
    day = set(r[0] for r in replayed.select("part_created").distinct().collect())
    assert day == {dt.date(2025, 1, 1)}


def test_restore_equals_runs(spark, sf001, schedule):
    _, days = schedule
    wh = jobs.landed_warehouse(spark, sf001, "test-restore")
    wh.restore(days[2])
    ref = jobs.landed_warehouse(spark, sf001, "test-restore-ref")
    ref.run_days(days[:3])
    for f in FEEDS.values():
        assert wh.raw(f).count() == ref.raw(f).count()
        assert wh.staging(f).count() == ref.staging(f).count()
    assert diff_rows(_rows(wh.final(FEEDS["sales"]), SALES_COLS), _rows(ref.final(FEEDS["sales"]), SALES_COLS)) == []


def test_full_refresh_reports_and_skips(spark, sf001):
    summary = {r["table_name"]: r for r in jobs.full_refresh_build(spark, sf001).collect()}
    assert len(summary) == 14
    assert summary["raw_sales"]["status"] == "built"
    for name, row in summary.items():
        if row["status"] == "skipped":
            assert row["row_count"] is None and row["failed_checks"] is None


def test_refresh_replaces_the_tables_of_a_used_warehouse(spark, sf001):
    wh = jobs.landed_warehouse(spark, sf001, "test-refresh")
    seed, days = feeds.read_table(spark, sf001, feeds.BRAND_SEED), wh.landed_days()
    wh.run(layers.day_instant(days[0]), up_to=days[0])
    counts = []
    for _ in range(2):
        built = {r["table_name"]: r["row_count"] for r in wh.full_refresh(seed).collect()}
        counts.append((built, *[wh.table(n).count() for f in FEEDS.values() for n in (f.raw, f.staging, f.final)]))
    assert counts[0] == counts[1]
    for f in FEEDS.values():
        assert wh.raw(f).count() == feeds.scan_landing(spark, wh.landing(f), None).count()


def test_check_report_has_all_declared_checks(spark, sf001):
    report = jobs.quality_check_report(spark, sf001).collect()
    assert len(report) == 79
    kinds = {r["check_name"] for r in report}
    assert kinds == {"not_null", "unique", "unique_combination", "of_type", "between", "accepted_values"}
    assert all(r["failures"] == 0 for r in report if r["check_name"] == "of_type")
    # unknown reps leave attribution rows without a rep id
    attr = [r for r in report if r["table_name"] == quality.ATTRIBUTION_VIEW
            and r["column_name"] == "sales_representative_id"]
    assert attr and not attr[0]["passed"]
    assert os.environ["TEST_DATA_DIR"]


def test_inbox_run_puts_valid_deliveries_on_top_of_the_history(spark, sf001):
    got = jobs.inbox_delivery_run(spark, sf001)
    cols = [c for c in SALES_COLS if c != "ingestion_timestamp"]
    delivered = jobs.csv_sales_rows(spark, sf001).withColumn("filename", F.lit(None).cast("string"))
    new = replay.final_sales_state(replay.staged_sales_history(delivered))
    old = build.final_sales(feeds.read_feed_as_landed(spark, sf001, feeds.SALES_FEED))
    want = old.join(new, "sales_transaction_id", "left_anti").select(*cols).unionByName(new.select(*cols))
    assert new.count() > 0 and diff_rows(_rows(got, cols), _rows(want, cols)) == []
    noon = F.timestamp_seconds(F.unix_date("part_created").cast("long") * 86400 + 43200)
    fresh = F.when(F.col("part_created") > F.lit(dt.date(2025, 3, 31)), noon).otherwise(F.lit(layers.DEFAULT_RUN_TS))
    assert got.where(F.col("ingestion_timestamp") != fresh).isEmpty()
