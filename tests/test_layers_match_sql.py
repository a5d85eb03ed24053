"""Stored layer tables and the daily-schedule state equal the SQL statement of
their rules (file paths and instants left out, since they depend on the run)."""

from tallyhouse import jobs
from tallyhouse.plans import reference_sql as R

from tests.conftest import duck_over
from tests.frames import diff_rows


def _check(spark, folder, job, sql, columns):
    expected = duck_over(folder).execute(sql).fetchall()
    actual = [tuple(r[c] for c in columns) for r in getattr(jobs, job)(spark, folder).collect()]
    assert diff_rows(actual, expected) == []


def test_final_sales(spark, sf001):
    _check(spark, sf001, "final_sales_upsert", R.FINAL_SALES_COLUMNS,
           ["sales_transaction_id", "product_id", "sales_representative_id", "sales_transaction_date", "sales_year",
            "sales_month", "revenue_per_sales", "part_created"])


def test_final_ads(spark, sf001):
    _check(spark, sf001, "final_dsp_upsert", R.FINAL_DSP_COLUMNS,
           ["advertisement_id", "brand", "product_id", "advertisement_timestamp", "advertisment_impression",
            "user_clicks_on_ad", "click_through_rate", "part_created"])


def test_final_stints(spark, sf001):
    _check(spark, sf001, "final_reps_upsert", R.FINAL_REPS_COLUMNS,
           ["sales_representative_id", "sales_representative_name", "sales_representative_team",
            "sales_representative_region", "sales_rep_start_date", "sales_rep_end_date", "is_team_overlapping"])


def test_staging_sales(spark, sf001):
    _check(spark, sf001, "staging_sales_build", R.STAGING_SALES_COLUMNS,
           ["sales_transaction_id", "product_id", "sales_representative_id", "sales_transaction_date",
            "revenue_per_sales", "part_created"])


def test_daily_final_sales(spark, sf001):
    cols = ["sales_transaction_id", "product_id", "sales_representative_id", "sales_transaction_date", "sales_year",
            "sales_month", "revenue_per_sales", "part_created"]
    _check(spark, sf001, "daily_incremental_run", R.DAILY_FINAL_SALES_COLUMNS, cols)
    _check(spark, sf001, "streaming_sales_upsert", R.DAILY_FINAL_SALES_COLUMNS, cols)
