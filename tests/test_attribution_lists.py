"""Attribution pairs sales with ads last, from lists.  The sales, ads and stints are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import ATTRIBUTION_VIEW, DECLARED, run_checks
from tallyhouse.plans import reports


@pytest.fixture(scope="module")
def busy_day(spark):
    """A product with 70 ads before 150 sales of one day, a sale without ads and one without a product; R1 has two stints."""
    sales = spark.range(152).select(
        F.concat(F.lit("S"), "id").alias("sales_transaction_id"),
        F.when(F.col("id") < 150, "P").when(F.col("id") == 150, "Q").alias("product_id"),
        F.lit("2025-01-05").cast("date").alias("sales_transaction_date"), F.lit(1.0).cast("float").alias("revenue_per_sales"),
        F.when(F.col("id") < 50, "R1").otherwise("R2").alias("sales_representative_id"))
    ads = spark.range(70).select(
        F.concat(F.lit("A"), "id").alias("advertisement_id"), F.lit("P").alias("product_id"),
        (F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins="id")).alias("advertisement_timestamp"),
        F.lit(2).alias("advertisment_impression"), F.lit(1).alias("user_clicks_on_ad"))
    stints = spark.createDataFrame(
        [("R1", "Ann"), ("R1", "Ann B")], "sales_representative_id string, sales_representative_name string")
    return sales, ads, stints


def test_every_pair_of_a_busy_day_is_there_with_its_ranks(busy_day):
    rows = reports.touch_attribution(*busy_day).cache()
    assert rows.count() == rows.distinct().count() == 70 * (150 + 50) + 2
    third = rows.where("advertisement_id = 'A2'").select("first_touch", "last_touch").distinct().collect()
    assert [tuple(r) for r in third] == [(2 * 200 + 1, 67 * 200 + 1)]
    assert [r[0] for r in rows.select("product_id").collect()] == ["P"] * 14000 + ["Q", None]
    rows.unpersist()


def test_single_pairs_are_neither_shuffled_nor_sorted(busy_day):
    sales, ads, stints = busy_day
    for report in (reports.touch_attribution(*busy_day), reports.attribution_per_sale_ranks(sales, ads)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        pairs = plan.index("Generate explode(ad")
        assert pairs < plan.index("Exchange") and pairs < plan.index("Sort ")


def test_checks_count_every_row_of_the_report_without_its_pairs(spark, busy_day):
    checks = DECLARED[ATTRIBUTION_VIEW]
    counted = run_checks(spark, reports.counted_attribution(*busy_day), checks, counts="rows")
    failures = {r["column_name"]: r["failures"] for r in counted.collect()}
    assert failures == {c.column: 0 for c in checks} | {"product_id": 1, "sales_representative_id": 70 * 100 + 2}
    assert sorted(counted.collect()) == sorted(run_checks(spark, reports.attributed_sales(*busy_day), checks).collect())
