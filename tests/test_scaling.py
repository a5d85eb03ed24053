"""Work that must not grow faster than the feeds: rows sorted, shuffled and read again.

All rows here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import layers, replay
from tallyhouse.plans.warehouse import FEEDS, STAGING_SCHEMAS, Warehouse
from tallyhouse.session import configure
from tallyhouse.sources import feeds, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_task_reads_a_small_part_of_a_large_file(spark, tmp_path):
    configure(spark)
    spark.range(5_000_000, numPartitions=1).select(F.rand(1)).write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/t")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as on a table large for the number of cores
    try:
        assert spark.read.parquet(f"{tmp_path}/t").rdd.getNumPartitions() >= 3  # 40 MB
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_revisions_are_told_apart_without_copying_rows(spark):
    day = dt.date(2025, 1, 1)

    def staged(key, n, product, revenue):
        load = day + dt.timedelta(days=n)
        return (key, product, "R1", day, revenue, "f", layers.day_instant(load), load)

    rows = [staged("A", 0, "P1", float("nan")), staged("A", 1, "P1", float("nan")), staged("B", 0, None, 1.0),
            staged("B", 1, "P1", 1.0), staged("B", 2, "P1", 2.0), staged("C", 0, None, 1.0), staged("C", 1, None, 1.0)]
    found = replay.revision_history(spark.createDataFrame(rows, STAGING_SCHEMAS["sales"]))
    assert "Expand" not in _plan(found)
    assert {r["sales_transaction_id"]: (r["versions"], r["changed_fields"]) for r in found.collect()} == {
        "A": (2, ""), "B": (3, "product_id,revenue_per_sales"), "C": (2, "")}


def test_jobs_that_show_no_files_read_no_file_names(spark, sf001):
    for job in (jobs.incremental_vs_rebuild_diff, jobs.load_state_marks, jobs.revenue_restatements_by_run, jobs.forecast_inputs_as_known):
        assert "file_path" not in _plan(job(spark, sf001)), job.__name__


def test_a_build_lands_only_the_feed_it_reads(spark, sf001):
    root = jobs.staging_sales_build(spark, sf001).inputFiles()[0].removeprefix("file://").split("/staging/")[0]
    assert os.listdir(f"{root}/landing") == ["sales_feed"]


def test_a_run_just_staged_is_not_searched_for_newest_versions(spark, tmp_path, monkeypatch):
    batches, real = [], tables.upsert_keyed
    monkeypatch.setattr(tables, "upsert_keyed", lambda spark, batch, *rest: batches.append(_plan(batch)) or real(spark, batch, *rest))
    sales, wh = FEEDS["sales"], Warehouse(spark, str(tmp_path))
    for n, revenue in enumerate([1.0, 2.0, 3.0]):
        day = dt.date(2025, 1, 1 + n)
        rows = [("TX1", "P1", "R1", "2025-01-01", revenue, day), ("TX1", "P1", "R1", "2025-01-01", revenue / 2, day)]
        feeds.land(spark.createDataFrame(rows, "transaction_id string, product_id string, rep_id string, date string, revenue double, part_created date"),
                   wh.landing_root, sales.landing)
        wh.load_raw(sales, layers.day_instant(day))
        wh.stage(sales, layers.day_instant(day))
        if n != 1:  # the third run finds two staged runs, which hold the id twice
            wh.finalize(sales, layers.day_instant(day))
        assert [r["revenue_per_sales"] for r in wh.final(sales).collect()] == [[1.0], [1.0], [3.0]][n]
    assert ["Window" in plan for plan in batches] == [False, True]


def test_upsert_takes_its_keys_from_rows_that_repeat_them(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, "id string, n long")
    path, kind = f"{tmp_path}/t", frame([]).schema
    tables.upsert_keyed(spark, frame([("a", 1), ("b", 1)]), path, kind, ["id"], "1", 4)
    tables.upsert_keyed(spark, frame([("a", 3), ("c", 3)]), path, kind, ["id"], "2", named=frame([("a", 2), ("a", 3), ("c", 3)]))
    assert sorted(map(tuple, tables.read_keyed(spark, path, kind).collect())) == [("a", 3), ("b", 1), ("c", 3)]


def test_a_small_batch_leaves_other_rows_unshuffled(spark, tmp_path, monkeypatch):
    plans, real = [], tables._publish
    monkeypatch.setattr(tables, "_publish", lambda spark, df, *rest, **more: plans.append(df) or real(spark, df, *rest, **more))
    frame = lambda rows: spark.createDataFrame(rows, "id string, n long")
    path, kind = f"{tmp_path}/t", frame([]).schema
    want = {f"k{i}": i for i in range(100)} | {"k3": -1, "new": 0}
    tables.upsert_keyed(spark, frame([(f"k{i}", i) for i in range(100)]), path, kind, ["id"], "1", 4)
    for few, tag in ((10, "2"), (0, "3")):  # keys sent to every task, and joined by a shuffle
        monkeypatch.setattr(tables, "FEW_ROWS", few)
        tables.upsert_keyed(spark, frame([("k3", -1), ("new", 0)]), path, kind, ["id"], tag)
        assert dict(map(tuple, tables.read_keyed(spark, path, kind).collect())) == want
        assert tables.read_keyed(spark, path, kind).count() == len(want)
    tops = [df._jdf.queryExecution().optimizedPlan().nodeName() for df in plans]
    assert tops == ["RebalancePartitions", "Union", "RebalancePartitions"]
