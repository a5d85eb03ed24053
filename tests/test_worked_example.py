"""A small hand-made delivery whose report values were worked out by hand.

The ids, names and values are made up for the test.  They pin the window
edges of the lookback join, the fan-out over rep stints and the rank gaps.
"""

import datetime as dt

import pytest

from tallyhouse.plans import build, reports

LOAD_DAY = dt.date(2025, 1, 1)

SALES = [
    ("T1", "P001", "R1", "2022-03-10", 100.0),
    ("T2", "P001", "R1", "2024-03-10", 150.0),
    ("T3", "P001", "R2", "2024-03-10", 50.0),
    ("T4", "P002", "R9", "2024-03-10", 80.0),
    ("T5", "P002", "R2", "not-a-date", 70.0),
    ("T6", "P002", "R2", "2024-03-11", None),
]
ADS = [
    ("A1", "Brand A", "P001", "2024-03-03 00:00:00", 100, 10),
    ("A2", "Brand A", "P001", "2024-03-02 23:59:59", 100, 5),
    ("A3", "Brand A", "P001", "2024-03-10 00:00:00", 200, 50),
    ("A4", "BRAND A", "P001", "2024-03-10 09:00:00", 300, 25),
    ("A5", "Brand B", "P002", "2024-03-10 00:00:00", 0, 0),
    ("A6", "Brand B", "P002", "not-a-time", 10, 1),
    ("A7", "Brand B", "P002", "2024-03-09 00:00:00", 3000000000, 1),
]
REPS = [
    ("R1", "Rep One", "Retail", "East", "2020-01-01", "2022-12-31"),
    ("R1", "Rep One", "Online", "East", "2023-01-01", None),
    ("R2", "Rep Two", "Retail", "", "2021-06-01", None),
    ("R3", "Rep Three", "Online", "West", "n/a", None),
]


@pytest.fixture(scope="module")
def finals(spark):
    def landed(rows, ddl):
        df = spark.createDataFrame([r + ("landing/part_created=2025-01-01/f.parquet", LOAD_DAY) for r in rows],
                                   ddl + ", filename string, part_created date")
        return df

    sales = build.final_sales(landed(SALES, "transaction_id string, product_id string, rep_id string, date string, "
                                            "revenue double"))
    ads = build.final_dsp(landed(ADS, "ad_id string, brand string, product_id string, timestamp string, "
                                      "impressions bigint, clicks bigint"))
    reps = build.final_reps(landed(REPS, "rep_id string, rep_name string, team string, region string, "
                                         "start_date string, end_date string"))
    return sales, ads, reps


def test_final_layer(finals):
    sales, ads, reps = finals
    assert sorted(r["sales_transaction_id"] for r in sales.collect()) == ["T1", "T2", "T3", "T4"]
    got_ads = {r["advertisement_id"]: (r["brand"], r["click_through_rate"]) for r in ads.collect()}
    assert sorted(got_ads) == ["A1", "A2", "A3", "A4", "A5"]
    assert got_ads["A4"][0] == "brand a" and got_ads["A5"][1] == 0.0
    stints = {(r["sales_representative_id"], str(r["sales_rep_start_date"])): r for r in reps.collect()}
    assert set(stints) == {("R1", "2020-01-01"), ("R1", "2023-01-01"), ("R2", "2021-06-01")}
    assert stints[("R2", "2021-06-01")]["sales_representative_region"] == "Unknown"
    assert [k for k, r in stints.items() if r["is_team_overlapping"]] == [("R1", "2020-01-01")]


def test_growth(finals):
    sales, _, _ = finals
    rep = {(r[0], r[1]): tuple(r[2:]) for r in reports.revenue_by_sales_rep_with_yoy_growth(sales).collect()}
    assert rep == {("R1", 2022): (100.0, None, None), ("R1", 2024): (150.0, 100.0, 50.0),
                   ("R2", 2024): (50.0, None, None), ("R9", 2024): (80.0, None, None)}
    prod = {(r[0], r[1]): tuple(r[2:]) for r in reports.revenue_per_product_with_yoy_growth(sales).collect()}
    assert prod == {("P001", 2022): (100.0, None, None), ("P001", 2024): (200.0, 100.0, 100.0),
                    ("P002", 2024): (80.0, None, None)}


def test_ad_impact(finals):
    rows = reports.ad_impact_on_sales(*finals).collect()
    assert sorted((r["sales_representative_id"], r["revenue_per_sales"]) for r in rows) == [
        ("R1", 150.0), ("R1", 150.0), ("R2", 50.0)]
    for r in rows:
        assert (r["product_id"], r["total_impressions"], r["total_clicks"]) == ("P001", 500, 75)
        assert r["click_through_rate"] == pytest.approx(0.15)
        assert r["total_revenue"] == 350.0 and r["impressions_on_sales_day"] == 1500


def test_attribution(finals):
    rows = reports.touch_attribution(*finals).collect()
    got = sorted((r["sales_transaction_id"], r["advertisement_id"], r["sales_representative_id"],
                  round(r["click_through_rate"], 6), r["first_touch"], r["last_touch"]) for r in rows)
    assert got == sorted(
        [("T1", None, "R1", 0.0, 7, 7)] * 2
        + [("T2", "A1", "R1", 0.1, 1, 4)] * 2
        + [("T2", "A3", "R1", 0.25, 4, 1)] * 2
        + [("T3", "A1", "R2", 0.1, 1, 4), ("T3", "A3", "R2", 0.25, 4, 1), ("T4", "A5", None, 0.0, 1, 1)]
    )
