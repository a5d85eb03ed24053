"""Data-driven attribution: credit learned from how sales follow ad exposure.

Fixed rules (first, last or linear touch) decide credit without looking at
the data.  Here a lag-response model is fitted first: for every product and
day, revenue is regressed on the impressions the product's ads delivered
0, 1, ..., N days before that day's midnight,

    revenue(p, d) = a + sum_k b_k * impressions_k(p, d).

b_k is the revenue one impression earns k days later.  Each sale's revenue is
then split over its qualifying ads in proportion to max(b_k, 0) x impressions
of the ad (k = the ad's lag to the sale); when every weight is zero the split
is equal.  Revenue is never counted twice: summed over ads it equals the
revenue of sales that have at least one qualifying ad.

All model inputs are reduced by Spark to one row of 1 + 2(N+2) + (N+1)(N+2)/2
moment sums; only that fixed-size row reaches the driver, where the normal
equations are solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.reports import LOOKBACK_DAYS, product_days, reached_days


def _lag_days(sale_day: str, ad_time: str):
    """Whole days between the ad time and the sale's midnight."""
    return F.extract(F.lit("DAY"), F.col(sale_day).cast("timestamp_ntz") - F.col(ad_time)).cast("int")


def exposure_by_lag(ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Impressions per (product, day, lag k): ads whose time t has t <= midnight(day) <= t + days."""
    t = F.col("advertisement_timestamp")
    first = F.when(t == t.cast("date").cast("timestamp_ntz"), t.cast("date")).otherwise(F.date_add(t.cast("date"), 1))
    exploded = ads.where(t.isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", "advertisement_timestamp", F.greatest(F.col("advertisment_impression"), F.lit(0)).alias("imp"),
        F.explode(F.sequence(first, F.date_add(t.cast("date"), days))).alias("day"),
    ).where(F.col("day").cast("timestamp_ntz") <= t + F.make_dt_interval(F.lit(days)))
    return exploded.groupBy("product_id", "day", _lag_days("day", "advertisement_timestamp").alias("k")).agg(
        F.sum(F.col("imp").cast("double")).alias("x")
    )


def fit_lag_response(sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS) -> np.ndarray:
    """Least-squares [a, b_0, ..., b_days] of daily revenue on lagged impressions."""
    lags = list(range(days + 1))
    x = exposure_by_lag(ads, days).groupBy("product_id", "day").pivot("k", lags).agg(F.first("x"))
    y = (
        sales.where(F.col("product_id").isNotNull() & ~F.isnan("revenue_per_sales"))
        .groupBy("product_id", F.col("sales_transaction_date").alias("day"))
        .agg(F.sum(F.col("revenue_per_sales").cast("double")).alias("y"))
    )
    rows = x.join(y, ["product_id", "day"], "full_outer").select(
        F.coalesce(F.col("y"), F.lit(0.0)).alias("y"),
        *[F.coalesce(F.col(str(k)), F.lit(0.0)).alias(f"x{k}") for k in lags],
    )
    cols = ["one"] + [f"x{k}" for k in lags]
    rows = rows.withColumn("one", F.lit(1.0))
    sums = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"s_{i}_{j}") for i in range(len(cols))
            for j in range(i, len(cols))]
    sums += [F.sum(F.col(c) * F.col("y")).alias(f"t_{i}") for i, c in enumerate(cols)]
    m = rows.agg(*sums).first()
    n = len(cols)
    xtx = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = m[f"s_{i}_{j}"] or 0.0
    xty = np.array([m[f"t_{i}"] or 0.0 for i in range(n)])
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef


def data_driven_attribution(sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Revenue credited to each ad by the fitted lag-response weights."""
    coef = fit_lag_response(sales, ads, days)
    weights = [max(float(b), 0.0) for b in coef[1:]]
    if sum(weights) == 0.0:
        weights = [1.0] * len(weights)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), _lag_days(
        "sales_transaction_date", "advertisement_timestamp") + 1)
    score = weight * F.greatest(F.col("advertisment_impression"), F.lit(0)).cast("double")
    key = ["product_id", "sales_transaction_date"]
    scored = reached_days(ads, days).select("advertisement_id", *key, score.alias("score"))
    # all sales of a product and day share their ads, so revenue is split once per day
    totals = scored.groupBy(*key).agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("ads"))
    share = F.when(F.col("total") > 0, F.col("score") / F.col("total")).otherwise(1.0 / F.col("ads"))
    return scored.join(product_days(sales).join(totals, key), key).groupBy("advertisement_id", "product_id").agg(
        F.sum("sales").alias("sales"),
        F.sum(F.col("revenue") * share).alias("attributed_revenue"),
    )
