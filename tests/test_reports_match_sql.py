"""Each report job equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from tallyhouse import jobs
from tallyhouse.plans import reference_sql as R

from tests.conftest import duck_over
from tests.frames import diff_rows

CASES = {
    "revenue_by_rep_yoy": R.REVENUE_BY_SALES_REP_WITH_YOY_GROWTH,
    "revenue_by_product_yoy": R.REVENUE_PER_PRODUCT_WITH_YOY_GROWTH,
    "yoy_growth_consecutive_years": R.PRODUCT_GROWTH_CONSECUTIVE_YEARS,
    "ad_impact_on_sales": R.AD_IMPACT_ON_SALES,
    "ad_touch_attribution": R.TOUCH_ATTRIBUTION,
    "attribution_stint_in_force": R.ATTRIBUTION_STINT_IN_FORCE,
    "attribution_per_sale_ranks": R.ATTRIBUTION_PER_SALE_RANKS,
    "sales_stint_in_force": R.SALES_STINT_IN_FORCE,
    "ad_impact_stint_in_force": R.AD_IMPACT_STINT_IN_FORCE,
    "monthly_revenue_by_product": R.MONTHLY_REVENUE_BY_PRODUCT,
    "revenue_by_team_region": R.REVENUE_BY_TEAM_REGION,
    "brand_revenue_yoy": R.BRAND_REVENUE_YOY,
    "top_products_by_year": R.TOP_PRODUCTS_BY_YEAR,
    "unknown_rep_sales": R.UNKNOWN_REP_SALES,
    "unattributed_sales_by_month": R.UNATTRIBUTED_SALES_BY_MONTH,
    "linear_attribution_by_ad": R.LINEAR_ATTRIBUTION_BY_AD,
    "first_last_touch_credit": R.FIRST_LAST_TOUCH_CREDIT,
    "attribution_window_sensitivity": R.ATTRIBUTION_WINDOW_SENSITIVITY,
    "product_day_ad_impact": R.PRODUCT_DAY_AD_IMPACT,
    "rolling_ctr_7day": R.ROLLING_CTR_7DAY,
    "ctr_range_violations": R.CTR_RANGE_VIOLATIONS,
    "ad_brand_seed_mismatch": R.AD_BRAND_SEED_MISMATCH,
    "late_arrival_profile": R.LATE_ARRIVAL_PROFILE,
    "rep_tenure_islands": R.REP_TENURE_ISLANDS,
    "true_stint_overlaps": R.TRUE_STINT_OVERLAPS,
    "revenue_decimal_totals": R.REVENUE_DECIMAL_TOTALS,
    "rejected_rows_quarantine": R.REJECTED_ROWS_QUARANTINE,
    "brand_seed_load": R.BRAND_SEED_LOAD,
    "ad_impact_regression": R.AD_IMPACT_REGRESSION,
    "revenue_trend_forecast": R.REVENUE_TREND_FORECAST,
    "daily_revenue_anomalies": R.DAILY_REVENUE_ANOMALIES,
    "duplicate_delivery_report": R.DUPLICATE_DELIVERY_REPORT,
    "ad_efficiency_by_product_year": R.AD_EFFICIENCY_BY_PRODUCT_YEAR,
    "team_revenue_yoy": R.TEAM_REVENUE_YOY,
    "sales_revision_history": R.SALES_REVISION_HISTORY,
    "layer_reconciliation": R.LAYER_RECONCILIATION,
    "brand_halo_sales": R.BRAND_HALO_SALES,
    "rep_growth_drivers": R.REP_GROWTH_DRIVERS,
    "forecast_inputs_as_known": R.FORECAST_INPUTS_AS_KNOWN,
    "revenue_restatements_by_run": R.REVENUE_RESTATEMENTS_BY_RUN,
    "incremental_vs_rebuild_diff": R.INCREMENTAL_VS_REBUILD_DIFF,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck_over(path).execute(CASES[name]).fetchall()
    actual = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    assert diff_rows(actual, expected, rel=1e-6) == []
