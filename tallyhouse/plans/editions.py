"""Tables and reports as they stood after every scheduled run.

The staged history holds each key's winner of every run.  A valid winner is
the key's current version from its own run until the run that brings the next
one, so the tables after all runs follow from one window over the history.
Rows are repeated for single runs as late as possible: after sums where a
report adds rows up, and only for rows that reach the report otherwise.

Run days come as a list: one date for each run, read from folder names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse.functions.columns import finite_or_zero
from tallyhouse.plans import layers, reports

RUN = "run_day"
HELD = ["part_created", "held_until"]


def versions(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `held_until`: the run day at which the next version of the key replaces a row, NULL for current rows."""
    return valid.withColumn("held_until", F.lead("part_created").over(Window.partitionBy(*keys).orderBy("part_created")))


def sales_versions(staged: DataFrame) -> DataFrame:
    year = F.year("sales_transaction_date").cast("long")
    return versions(layers.valid_sales(staged), layers.SALES_KEY).withColumn("sales_year", year)


def ads_versions(staged: DataFrame) -> DataFrame:
    return versions(layers.valid_ads(staged), layers.ADS_KEY)


def stint_versions(staged: DataFrame) -> DataFrame:
    """Stints of known reps; others join no sale."""
    return versions(staged.dropna(subset=layers.STINT_KEY), layers.STINT_KEY)


def at_runs(rows: DataFrame, runs: Sequence[dt.date], among: Callable[[Column], Column] | None = None) -> DataFrame:
    """Repeat each version for the run days at which it is current, and which pass `among` if given, as `run_day`."""
    def current(day: Column) -> Column:
        held = (day >= F.col("part_created")) & (F.col("held_until").isNull() | (day < F.col("held_until")))
        return held & among(day) if among else held

    calendar = F.array(*[F.lit(d) for d in runs]).cast("array<date>")
    return rows.withColumn(RUN, F.explode(F.filter(calendar, current))).drop(*HELD)


# ---------------------------------------------------------------- reports


def _yearly(sales: DataFrame, key: str, runs: Sequence[dt.date]) -> DataFrame:
    """Revenue per key and year of the sales that came and went with the same runs, at each run."""
    sums = sales_versions(sales).groupBy(key, "sales_year", *HELD).agg(
        F.sum(F.col("revenue_per_sales").cast("double")).alias("revenue_per_sales"))
    return at_runs(sums, runs)


def rep_growth(sales: DataFrame, ads: DataFrame, stints: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    return reports.revenue_by_sales_rep_with_yoy_growth(_yearly(sales, "sales_representative_id", runs), within=[RUN])


def product_growth(sales: DataFrame, ads: DataFrame, stints: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    return reports.revenue_per_product_with_yoy_growth(_yearly(sales, "product_id", runs), within=[RUN])


def ad_impact(sales: DataFrame, ads: DataFrame, stints: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    shown = ads_versions(ads)
    ad_days = shown.select("product_id", F.to_date("advertisement_timestamp").alias("sales_transaction_date")).distinct()
    near = sales_versions(sales).join(ad_days, ["product_id", "sales_transaction_date"], "left_semi")
    return reports.exposed_sales(at_runs(near, runs), at_runs(shown, runs), at_runs(stint_versions(stints), runs), [RUN])


def attribution(sales: DataFrame, ads: DataFrame, stints: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    return reports.attributed_sales(
        at_runs(sales_versions(sales), runs), at_runs(ads_versions(ads), runs), at_runs(stint_versions(stints), runs), within=[RUN])


#: The reports whose editions are tables, each made from the staged sales, ads and stints and the run days.
MAKERS = {
    "revenue_by_sales_rep_with_yoy_growth": rep_growth,
    "revenue_per_product_with_yoy_growth": product_growth,
    "ad_impact_on_sales": ad_impact,
}
#: What each report is called where the rows of all stand side by side.
SHORT_NAMES = {
    "revenue_by_sales_rep_with_yoy_growth": "revenue_by_rep_yoy",
    "revenue_per_product_with_yoy_growth": "revenue_by_product_yoy",
    "ad_impact_on_sales": "ad_impact_on_sales",
    "sales_attribution": "ad_touch_attribution",
}
COLUMNS = [
    RUN, "report", "product_id", "sales_representative_id", "sales_year", "total_revenue_by_sales_rep",
    "prev_year_revenue_by_sales_rep", "total_revenue_per_product", "prev_year_revenue", "yoy_growth_percentage",
    "sales_transaction_id", "sales_transaction_date", "revenue_per_sales", "total_impressions", "total_clicks",
    "click_through_rate", "total_revenue", "impressions_on_sales_day", "advertisement_id", "advertisment_impression",
    "user_clicks_on_ad", "sales_representative_name", "first_touch", "last_touch",
]


def schema(report: StructType) -> StructType:
    """Schema of a report's editions: its own columns behind the run day."""
    return StructType([StructField(RUN, DateType()), *report.fields])


def side_by_side(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one frame; columns that a report lacks are NULL."""
    out = None
    for name, rows in reports_by_name.items():
        rows = rows.withColumn("report", F.lit(SHORT_NAMES[name]))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*COLUMNS)


# ---------------------------------------------------------------- forecasting


def forecast_inputs(sales: DataFrame, ads: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    """Per load day and product, what was known about the 28 days before, and the revenue of the 7 days from then on.

    A product has a row when a sale or ad of those 28 days was known.  The
    revenue that followed is taken from the current sales, and is NULL while
    the last load day is not beyond those 7 days.  NaN and infinite revenue
    counts 0.
    """
    counts = ["revenue", "sales", "impressions", "clicks"]
    sold = sales_versions(sales).groupBy("product_id", F.col("sales_transaction_date").alias("day"), *HELD).agg(
        F.sum(finite_or_zero("revenue_per_sales")).alias("revenue"), F.count(F.lit(1)).alias("sales"))
    shown = ads_versions(ads).groupBy("product_id", F.to_date("advertisement_timestamp").alias("day"), *HELD).agg(
        F.sum(F.col("advertisment_impression").cast("long")).alias("impressions"),
        F.sum(F.col("user_clicks_on_ad").cast("long")).alias("clicks"))
    known = sold.unionByName(shown, allowMissingColumns=True).where(F.col("product_id").isNotNull()).fillna(0, counts)
    before = at_runs(known, runs, lambda run: F.datediff(run, "day").between(1, 28))
    after = at_runs(
        known.where("held_until is null and sales > 0").withColumn("part_created", F.date_sub("day", 6)), runs,
        lambda run: run <= F.col("day"))
    both = before.withColumn("known", F.lit(True)).unionByName(after.withColumn("known", F.lit(False)))
    week = F.col("known") & (F.datediff(RUN, "day") <= 7)

    def total(column: str, rows: Column) -> Column:
        return F.sum(F.when(rows, F.col(column)).otherwise(0))

    last = F.lit(max(runs, default=None)).cast("date")
    return both.groupBy(F.col(RUN).alias("load_day"), "product_id").agg(
        total("revenue", week).alias("revenue_7d"), total("revenue", F.col("known")).alias("revenue_28d"),
        total("sales", F.col("known")).alias("sales_28d"), total("impressions", week).alias("impressions_7d"),
        total("impressions", F.col("known")).alias("impressions_28d"), total("clicks", F.col("known")).alias("clicks_28d"),
        total("revenue", ~F.col("known")).alias("following_revenue_7d"), F.bool_or("known").alias("known"),
    ).where("known").drop("known").withColumn(
        "following_revenue_7d", F.when(F.datediff(last, "load_day") > 6, F.col("following_revenue_7d")))
