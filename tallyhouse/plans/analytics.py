"""Analytics on the warehouse layers beyond the four standard reports.

Revenue breakdowns, attribution credit rules, rolling ad metrics, rep tenure,
trend and anomaly models, approximate sketches and delivery-quality profiles.
Every function is a DataFrame transform; aggregations run as partial + final
hash aggregates and windows run over already-aggregated (product x day,
key x year) tables, never over raw rows of one hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.functions.columns import click_through_rate, finite_or_zero, try_date
from tallyhouse.operators.joins import broadcast_if_small, covered_ranges, lookback_join
from tallyhouse.plans.reports import LOOKBACK_DAYS, daily_ad_totals, product_days, reached_days, yearly_growth

PRODUCT_DAY = ["product_id", "sales_transaction_date"]
WHITESPACE_ONLY = r"(?U)^\s*$"

REJECTED_SCHEMA = StructType([StructField("feed", StringType()), StructField("record_id", StringType()),
                              StructField("part_created", DateType()), StructField("reason", StringType())])


def strip_ws(c: Column) -> Column:
    """Remove outer (Unicode) white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _rev() -> Column:
    return F.col("revenue_per_sales").cast("double")


# ---------------------------------------------------------------- revenue breakdowns


def monthly_revenue_by_product(sales: DataFrame) -> DataFrame:
    """Revenue, sale count and refund (negative revenue) count per product and month."""
    return sales.groupBy("product_id", "sales_year", "sales_month").agg(
        F.sum(_rev()).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("revenue_per_sales") < 0).alias("refunds"),
    )


def revenue_by_team_region(sales_in_force: DataFrame) -> DataFrame:
    """Yearly revenue per team and region of the stint in force on each sale's date."""
    return sales_in_force.groupBy(
        F.year("sales_transaction_date").cast("long").alias("sales_year"),
        "sales_representative_team",
        "sales_representative_region",
    ).agg(F.sum(_rev()).alias("revenue"), F.count(F.lit(1)).alias("sales"))


def with_seed_brand(sales: DataFrame, seed: DataFrame) -> DataFrame:
    """Attach the lookup brand, trimmed and lower-cased; NULL for unknown products."""
    lookup = broadcast_if_small(seed.select("product_id", F.lower(strip_ws(F.col("brand"))).alias("brand")))
    return sales.join(lookup, "product_id", "left")


def brand_revenue_yoy(sales: DataFrame, seed: DataFrame) -> DataFrame:
    """Yearly revenue per lookup brand with previous-year total and growth."""
    return yearly_growth(with_seed_brand(sales, seed), "brand", "total_revenue", "prev_year_revenue")


def top_products_by_year(sales: DataFrame, top: int = 10) -> DataFrame:
    """The `top` products by revenue per year; ties at the cut are kept, NaN totals left out."""
    totals = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("sales_year", "product_id")
        .agg(F.sum(_rev()).alias("revenue"))
        .where(~F.isnan("revenue"))
    )
    w = Window.partitionBy("sales_year").orderBy(F.col("revenue").desc())
    return totals.withColumn("rank", F.rank().over(w).cast("long")).where(F.col("rank") <= top)


def revenue_decimal_totals(sales_with_delivered: DataFrame) -> DataFrame:
    """Exact yearly revenue per product in cents from the delivered doubles.

    `sales_with_delivered` is final sales carrying `delivered_revenue`, the
    double of each row's winning version.  Cents are rounded half away from
    zero; NaN revenue is counted apart and left out of the total.
    """
    cents = F.col("delivered_revenue").try_cast("decimal(38,2)")
    is_nan = F.isnan("delivered_revenue")
    return sales_with_delivered.groupBy("product_id", "sales_year").agg(
        F.sum(F.when(~is_nan, cents)).cast("decimal(38,2)").alias("total_revenue"),
        F.count_if(~is_nan & cents.isNotNull()).alias("sales"),
        F.count_if(is_nan).alias("nan_sales"),
    )


def unknown_rep_sales(sales: DataFrame, stints: DataFrame) -> DataFrame:
    """Rep ids credited with final sales that have no stint (NULL id as one row)."""
    known = broadcast_if_small(stints.select("sales_representative_id").distinct())
    return (
        sales.join(known, "sales_representative_id", "left_anti")
        .groupBy("sales_representative_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(_rev()).alias("revenue"))
    )


# ---------------------------------------------------------------- attribution rules


def unattributed_sales_by_month(sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per product and month: sales, sales with a qualifying ad, revenue of the others."""
    known = sales.where(F.col("product_id").isNotNull()).select(
        "sales_transaction_id", "product_id", "sales_transaction_date", "revenue_per_sales",
        "sales_representative_id", "sales_year", "sales_month",
    )
    unmatched = lookback_join(
        known, ads.select("product_id", "advertisement_timestamp"), "sales_transaction_date",
        "advertisement_timestamp", ["product_id"], days=days, how="left_anti",
    )
    keys = ["product_id", "sales_year", "sales_month"]
    all_sales = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))
    lost = unmatched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__unmatched"), F.sum(_rev()).alias("unattributed_revenue")
    )
    return all_sales.join(lost, keys, "left").select(
        *keys,
        "sales",
        (F.col("sales") - F.coalesce(F.col("__unmatched"), F.lit(0))).alias("attributed_sales"),
        F.coalesce(F.col("unattributed_revenue"), F.lit(0.0)).alias("unattributed_revenue"),
    )


def linear_attribution_by_ad(sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Split each sale's revenue equally over its qualifying ads; total per ad."""
    reached = reached_days(ads, days).select("advertisement_id", *PRODUCT_DAY)
    shared = product_days(sales).join(reached.groupBy(*PRODUCT_DAY).agg(F.count(F.lit(1)).alias("ads")), PRODUCT_DAY)
    return reached.join(shared, PRODUCT_DAY).groupBy("advertisement_id", "product_id").agg(
        F.sum("sales").alias("sales"), F.sum(F.col("revenue") / F.col("ads")).alias("attributed_revenue")
    )


def first_last_touch_credit(sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Full credit to each sale's earliest and latest qualifying ad (ties: smallest ad id)."""
    age = F.col("sales_transaction_date").cast("timestamp_ntz") - F.col("advertisement_timestamp")
    touches = reached_days(ads, days).withColumn("age", age).groupBy(*PRODUCT_DAY).agg(
        F.min(F.struct("advertisement_timestamp", "advertisement_id"))["advertisement_id"].alias("first"),
        F.min(F.struct("age", "advertisement_id"))["advertisement_id"].alias("last"),
    )
    credited = product_days(sales).join(touches, PRODUCT_DAY).select(
        "sales", "revenue", F.explode(F.create_map(F.lit("first"), "first", F.lit("last"), "last")).alias("touch", "advertisement_id"))
    total = lambda touch, column, zero: F.coalesce(F.sum(F.when(F.col("touch") == touch, F.col(column))), F.lit(zero))
    return credited.groupBy("advertisement_id").agg(
        total("first", "sales", 0).alias("first_touch_sales"),
        total("first", "revenue", 0.0).alias("first_touch_revenue"),
        total("last", "sales", 0).alias("last_touch_sales"),
        total("last", "revenue", 0.0).alias("last_touch_revenue"),
    )


def attribution_window_sensitivity(
    sales: DataFrame, ads: DataFrame, windows: tuple[int, ...] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Sales, matched sales and (sale, ad) pairs for each lookback window length.

    Ads are counted per sale day they reach and window that holds them; a day's
    pairs are then its sales times its ads.  Ads of one product and day are
    counted first, so a longer window doesn't copy single ads.
    """
    day = F.col("advertisement_timestamp").cast("date").cast("timestamp_ntz")
    time = F.when(F.col("advertisement_timestamp") == day, day).otherwise(day + F.make_dt_interval(hours=F.lit(12)))
    counted = ads.groupBy("product_id", time.alias("advertisement_timestamp")).agg(F.count(F.lit(1)).alias("ads"))
    ads_within = [F.sum(F.when(F.col("days_after") <= n, F.col("ads")).otherwise(0)).alias(f"a{n}") for n in windows]
    reached = reached_days(counted, max(windows)).groupBy(*PRODUCT_DAY).agg(*ads_within)
    rows = product_days(sales).join(reached, PRODUCT_DAY, "left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    aggs = [total(F.col("sales")).alias("sales")]
    for n in windows:
        aggs.append(total(F.when(F.col(f"a{n}") > 0, F.col("sales"))).alias(f"m{n}"))
        aggs.append(total(F.col("sales") * F.col(f"a{n}")).alias(f"p{n}"))
    stack = ", ".join(f"{n}L, m{n}, p{n}" for n in windows)
    return rows.agg(*aggs).selectExpr(
        "sales", f"stack({len(windows)}, {stack}) as (window_days, matched_sales, pairs)"
    ).select("window_days", "sales", "matched_sales", "pairs")


# ---------------------------------------------------------------- ad metrics


def product_day_ad_impact(sales: DataFrame, ads: DataFrame) -> DataFrame:
    """Per product and day: sales and revenue beside ad impressions, clicks and CTR."""
    day_sales = sales.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", F.col("sales_transaction_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum(_rev()).alias("revenue"))
    day_ads = daily_ad_totals(ads.where(F.col("product_id").isNotNull())).withColumnRenamed(
        "sales_transaction_date", "day"
    )
    joined = day_sales.join(day_ads, ["product_id", "day"], "full_outer")
    return joined.select(
        "product_id",
        "day",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("total_impressions", F.lit(0)).cast("long").alias("impressions"),
        F.coalesce("total_clicks", F.lit(0)).cast("long").alias("clicks"),
        click_through_rate(F.coalesce("total_clicks", F.lit(0)), F.coalesce("total_impressions", F.lit(0))).alias(
            "click_through_rate"
        ),
    )


def rolling_ctr_7day(ads: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling impressions, clicks and CTR per product, per ad day."""
    daily = daily_ad_totals(ads.where(F.col("product_id").isNotNull())).withColumnRenamed(
        "sales_transaction_date", "ad_date"
    )
    w = Window.partitionBy("product_id").orderBy(F.unix_date("ad_date")).rangeBetween(-6, 0)
    rolled = daily.select(
        "product_id",
        "ad_date",
        F.sum("total_impressions").over(w).alias("impressions_7d"),
        F.sum("total_clicks").over(w).alias("clicks_7d"),
    )
    return rolled.withColumn("ctr_7d", click_through_rate("clicks_7d", "impressions_7d"))


def ad_impact_regression(product_days: DataFrame, min_days: int = 30) -> DataFrame:
    """Per product, OLS of daily revenue on daily impressions (revenue per impression).

    Uses the product-day rows with impressions > 0 and non-NaN revenue; only
    products with at least `min_days` such rows are fitted.  Built from
    aggregate moments, so a product's days never need to meet in one task.
    """
    rows = product_days.where((F.col("impressions") > 0) & ~F.isnan("revenue")).select(
        "product_id", F.col("impressions").cast("double").alias("x"), F.col("revenue").alias("y")
    )
    m = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    ).where(F.col("days") >= min_days)
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when(F.col("vy") > 0, F.when(F.col("vx") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
                .otherwise(F.lit(0.0)))
    return m.select(
        "product_id",
        F.col("days").cast("long").alias("days"),
        F.when(F.col("vx") > 0, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).otherwise(F.col("my"))
        .alias("intercept"),
        slope.alias("slope"),
        r2.alias("r2"),
    )


# ---------------------------------------------------------------- trend and anomalies


def revenue_trend_forecast(
    monthly: DataFrame, first_year: int = 2021, last_year: int = 2024, min_months: int = 12, horizon: int = 3
) -> DataFrame:
    """Linear trend of monthly revenue per product, extended `horizon` months.

    Months first_year-01 .. last_year-12 get indexes 0..n-1; a month without a
    row counts 0.  Only the non-zero months need to be summed, since the index
    sums of the fixed month range are known in closed form.
    """
    n = (last_year - first_year + 1) * 12
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    idx = (F.col("sales_year") - first_year) * 12 + F.col("sales_month") - 1
    inside = monthly.where(
        F.col("product_id").isNotNull() & (F.col("sales_year") >= first_year) & (F.col("sales_year") <= last_year)
    )
    fit = inside.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__months"),
        F.count_if(F.isnan("revenue")).alias("__nan"),
        F.sum("revenue").alias("__sy"),
        F.sum(F.col("revenue") * idx).alias("__sxy"),
    ).where((F.col("__months") >= min_months) & (F.col("__nan") == 0))
    b = (F.lit(float(n)) * F.col("__sxy") - F.lit(sx) * F.col("__sy")) / F.lit(n * sxx - sx * sx)
    a = (F.col("__sy") - b * F.lit(sx)) / F.lit(float(n))
    fit = fit.select("product_id", a.alias("__a"), b.alias("slope"))
    steps = F.explode(F.sequence(F.lit(n), F.lit(n + horizon - 1)))
    out = fit.select("product_id", "__a", "slope", steps.alias("__i"))
    return out.select(
        "product_id",
        (F.lit(first_year) + F.floor(F.col("__i") / 12)).cast("long").alias("forecast_year"),
        (F.col("__i") % 12 + 1).cast("long").alias("forecast_month"),
        (F.col("__a") + F.col("slope") * F.col("__i")).alias("forecast_revenue"),
        "slope",
    )


def daily_revenue_anomalies(sales: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Product-days whose revenue is more than `threshold` standard deviations
    from the mean of the previous `baseline_days` calendar days (missing days 0)."""
    daily = (
        sales.where(F.col("product_id").isNotNull() & ~F.isnan("revenue_per_sales"))
        .groupBy("product_id", F.col("sales_transaction_date").alias("day"))
        .agg(F.sum(_rev()).alias("revenue"))
    )
    order = F.unix_date("day")
    w_prev = Window.partitionBy("product_id").orderBy(order).rangeBetween(-baseline_days, -1)
    w_all = Window.partitionBy("product_id")
    stats = daily.select(
        "product_id",
        "day",
        "revenue",
        F.min("day").over(w_all).alias("__first"),
        F.count("revenue").over(w_prev).alias("__n"),
        F.coalesce(F.avg("revenue").over(w_prev), F.lit(0.0)).alias("__m"),
        F.coalesce(F.var_pop("revenue").over(w_prev), F.lit(0.0)).alias("__v"),
    ).where(F.datediff("day", "__first") >= baseline_days)
    # days without sales count as 0: combine the spread of the present days with their distance from those
    n, m = F.col("__n"), F.col("__m")
    mean = n * m / baseline_days
    var = (n * F.col("__v") + n * m * m * (1 - n / baseline_days)) / baseline_days
    scored = stats.select("product_id", "day", "revenue", mean.alias("baseline_mean"),
                          F.sqrt(var).alias("baseline_std"))
    scored = scored.where(F.col("baseline_std") > 0).withColumn(
        "z", (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.where(F.abs("z") > threshold)


# ---------------------------------------------------------------- rep stints


def rep_tenure_islands(stints: DataFrame) -> DataFrame:
    """Merge each rep's overlapping or back-to-back stints into tenures."""
    far = F.lit("9999-12-31").cast("date")
    covered_end = F.when(F.col("sales_rep_end_date").isNull(), far).otherwise(
        F.greatest("sales_rep_end_date", "sales_rep_start_date")
    )
    s = stints.where(F.col("sales_rep_start_date").isNotNull()).withColumn("__end", covered_end)
    w = Window.partitionBy("sales_representative_id").orderBy("sales_rep_start_date", "__end")
    prev_end = F.max("__end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn(
        "__new", F.when(prev_end.isNull() | (F.col("sales_rep_start_date") > F.date_add(prev_end, 1)), 1).otherwise(0)
    ).withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = s.groupBy("sales_representative_id", "__island").agg(
        F.min("sales_rep_start_date").alias("tenure_start"),
        F.max("__end").alias("__tend"),
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct("sales_representative_team").alias("teams"),
    )
    return g.select(
        "sales_representative_id",
        "tenure_start",
        F.when(F.col("__tend") == far, F.lit(None).cast("date")).otherwise(F.col("__tend")).alias("tenure_end"),
        F.col("stints").cast("long"),
        F.col("teams").cast("long"),
    )


def true_stint_overlaps(stints: DataFrame) -> DataFrame:
    """Pairs of a rep's stints whose day ranges share at least one day."""
    s = stints.where(
        F.col("sales_rep_start_date").isNotNull()
        & (F.col("sales_rep_end_date").isNull() | (F.col("sales_rep_end_date") >= F.col("sales_rep_start_date")))
    ).select("sales_representative_id", "sales_rep_start_date", "sales_rep_end_date")
    a, b = s.alias("a"), s.alias("b")
    cond = (
        (F.col("a.sales_representative_id") == F.col("b.sales_representative_id"))
        & (F.col("a.sales_rep_start_date") < F.col("b.sales_rep_start_date"))
        & (F.col("a.sales_rep_end_date").isNull() | (F.col("b.sales_rep_start_date") <= F.col("a.sales_rep_end_date")))
    )
    ea, eb = F.col("a.sales_rep_end_date"), F.col("b.sales_rep_end_date")
    return a.join(b, cond).select(
        F.col("a.sales_representative_id").alias("sales_representative_id"),
        F.col("a.sales_rep_start_date").alias("first_start"),
        F.col("b.sales_rep_start_date").alias("second_start"),
        F.col("b.sales_rep_start_date").alias("overlap_start"),
        F.when(ea.isNull(), eb).when(eb.isNull(), ea).otherwise(F.least(ea, eb)).alias("overlap_end"),
    )


# ---------------------------------------------------------------- approximate sketches


def approx_distinct_sales_per_product_day(landed: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL estimate of distinct transaction ids per (product, load day).

    Ids are hashed to 64 bits first so the empty string counts as a value.  A
    sketch with lg_k=14 has a relative standard error below 1%; small groups
    stay in the sketch's exact list mode, so memory follows the data.
    """
    h = F.when(F.col("transaction_id").isNotNull(), F.xxhash64("transaction_id"))
    return landed.groupBy("product_id", "part_created").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(h, lg_k)), F.lit(0)).cast("double").alias(
            "distinct_sales_estimate"
        )
    )


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 revenue per product (rank error about n / accuracy)."""
    rows = sales.where(F.col("product_id").isNotNull() & ~F.isnan("revenue_per_sales"))
    q = F.percentile_approx("revenue_per_sales", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"), q.alias("__q")).select(
        "product_id",
        F.col("sales").cast("long"),
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def approx_top_products_by_rows(landed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all delivered rows, in one pass.

    A partial hash aggregate counts rows per product; the total is taken from
    the same small aggregated table, so the feed is scanned once.
    """
    counts = landed.groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("__n"))
    return (
        counts.crossJoin(F.broadcast(total))  # one row
        .where(F.col("product_id").isNotNull() & (F.col("c") >= F.col("__n") * share))
        .select("product_id", F.col("c").cast("long").alias("rows_estimate"))
    )


# ---------------------------------------------------------------- delivery quality


def late_arrival_profile(landed: DataFrame) -> DataFrame:
    """Rows per load day and lateness bucket (load day minus parsed sale day)."""
    lag = F.datediff("part_created", try_date("date"))
    bucket = (
        F.when(lag.isNull(), "unparsed")
        .when(lag < 0, "future")
        .when(lag <= 1, "0-1")
        .when(lag <= 6, "2-6")
        .when(lag <= 30, "7-30")
        .when(lag <= 365, "31-365")
        .otherwise("over 365")
    )
    return landed.groupBy("part_created", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def ctr_range_violations(ads: DataFrame) -> DataFrame:
    """Final ads whose click-through rate lies outside 0..1."""
    return ads.where((F.col("click_through_rate") < 0) | (F.col("click_through_rate") > 1)).select(
        "advertisement_id", "advertisment_impression", "user_clicks_on_ad", "click_through_rate"
    )


def ad_brand_seed_mismatch(ads: DataFrame, seed: DataFrame) -> DataFrame:
    """Final ads whose brand disagrees with the lookup brand (case and outer spaces ignored)."""
    lookup = broadcast_if_small(seed.select("product_id", F.col("brand").alias("seed_brand")))
    joined = ads.where(F.col("brand").isNotNull()).join(lookup, "product_id")
    ad_brand = F.lower(strip_ws(F.col("brand")))
    seed_brand = F.lower(strip_ws(F.col("seed_brand")))
    return joined.where(ad_brand != seed_brand).select(
        "advertisement_id", "product_id", F.col("brand").alias("ad_brand"), "seed_brand"
    )


def feed_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and blank texts per column, per feed table and load day.

    One aggregation per table computes every column's counts side by side; the
    result is unpivoted to one row per column.
    """
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "part_created"]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            is_text = dict(df.dtypes)[c] == "string"
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            blank = F.count_if(F.col(c).isNotNull() & F.col(c).rlike(WHITESPACE_ONLY)) if is_text else F.lit(0)
            aggs.append(blank.cast("long").alias(f"b_{c}"))
        g = df.groupBy("part_created").agg(*aggs)
        stack = ", ".join(f"'{c}', `n_{c}`, `b_{c}`" for c in cols)
        long = g.selectExpr(
            f"'{name}' as table_name", "part_created", "rows",
            f"stack({len(cols)}, {stack}) as (column_name, nulls, blanks)",
        ).select("table_name", "part_created", "column_name", "rows", "nulls", "blanks")
        out = long if out is None else out.unionByName(long)
    return out


def duplicate_delivery_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Exact repeats, repeated keys and redelivered keys per feed and load day.

    `tables` maps a table name to (landed rows, key columns).  Distinct rows
    treat NULL as equal to NULL and NaN as equal to NaN, as Spark's grouping does.
    """
    out = None
    for name, (df, keys) in tables.items():
        data_cols = [c for c in df.columns if c not in ("filename",)]
        rows = df.groupBy("part_created").agg(F.count(F.lit(1)).alias("rows"))
        distinct_rows = df.select(*data_cols).distinct()
        n_distinct = distinct_rows.groupBy("part_created").agg(F.count(F.lit(1)).alias("__distinct"))
        has_key = F.lit(True)
        for k in keys:
            has_key = has_key & F.col(k).isNotNull()
        keyed = distinct_rows.where(has_key)
        per_key_day = keyed.groupBy("part_created", *keys).agg(F.count(F.lit(1)).alias("__versions"))
        first_day = per_key_day.groupBy(*keys).agg(F.min("part_created").alias("__first"))
        flagged = per_key_day.join(first_day, keys)
        key_stats = flagged.groupBy("part_created").agg(
            F.count_if(F.col("__versions") >= 2).alias("repeated_keys"),
            F.count_if(F.col("part_created") > F.col("__first")).alias("redelivered_keys"),
        )
        report = rows.join(n_distinct, "part_created").join(key_stats, "part_created", "left").select(
            F.lit(name).alias("table_name"),
            "part_created",
            "rows",
            (F.col("rows") - F.col("__distinct")).alias("exact_repeats"),
            F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
            F.coalesce("redelivered_keys", F.lit(0)).cast("long").alias("redelivered_keys"),
        )
        out = report if out is None else out.unionByName(report)
    return out


def rejected_rows(staged_sales: DataFrame, staged_ads: DataFrame, staged_stints: DataFrame) -> DataFrame:
    """Staged rows the final layer drops, with the NULL columns that caused it."""

    def reasons(cols: list[str]) -> Column:
        return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])

    def pick(df: DataFrame, feed: str, id_col: str, required: list[str]) -> DataFrame:
        bad = F.lit(False)
        for c in required:
            bad = bad | F.col(c).isNull()
        return df.where(bad).select(
            F.lit(feed).alias("feed"), F.col(id_col).alias("record_id"), "part_created",
            reasons(required).alias("reason"),
        )

    return (
        pick(staged_sales, "sales", "sales_transaction_id",
             ["sales_transaction_id", "sales_transaction_date", "revenue_per_sales"])
        .unionByName(pick(staged_ads, "ads", "advertisement_id",
                          ["advertisement_id", "advertisement_timestamp", "advertisment_impression",
                           "user_clicks_on_ad"]))
        .unionByName(pick(staged_stints, "reps", "sales_representative_id", ["sales_rep_start_date"]))
    )


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count and distinct non-NULL key count of a table."""
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.when(nonnull, key)).alias("distinct_keys"),
    )



# ---------------------------------------------------------------- added analytics


def ad_efficiency_by_product_year(sales: DataFrame, ads: DataFrame) -> DataFrame:
    """Per product and calendar year: revenue beside the year's impressions and
    clicks, revenue per thousand impressions and CTR (NULL products left out).

    Both sides are aggregated to (product, year) before the full outer join,
    so the join runs over two small tables.
    """
    rev = sales.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", F.col("sales_year").alias("year")
    ).agg(F.sum(_rev()).alias("revenue"), F.count(F.lit(1)).alias("sales"))
    exp = ads.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", F.year("advertisement_timestamp").cast("long").alias("year")
    ).agg(
        F.sum(F.col("advertisment_impression").cast("long")).alias("impressions"),
        F.sum(F.col("user_clicks_on_ad").cast("long")).alias("clicks"),
    )
    j = rev.join(exp, ["product_id", "year"], "full_outer")
    impressions = F.coalesce("impressions", F.lit(0)).cast("long")
    clicks = F.coalesce("clicks", F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0.0))
    return j.select(
        "product_id",
        F.col("year").alias("sales_year"),
        revenue.alias("revenue"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        F.when(impressions > 0, revenue * 1000 / impressions).alias("revenue_per_mille"),
        click_through_rate(clicks, impressions).alias("click_through_rate"),
    )


def team_revenue_yoy(sales_in_force: DataFrame) -> DataFrame:
    """Yearly revenue per team of the stint in force on each sale's date, with
    the previous year's total and growth (no stint in force: NULL team)."""
    with_year = sales_in_force.withColumn("sales_year", F.year("sales_transaction_date").cast("long"))
    return yearly_growth(with_year, "sales_representative_team", "total_revenue", "prev_year_revenue")


def brand_halo_sales(sales: DataFrame, ads: DataFrame, seed: DataFrame, days: int = 7) -> DataFrame:
    """Sales and revenue per brand and year by the nearest ad support of the `days` days before the sale.

    'product' if the product itself was advertised, else 'brand' if the brand
    was, else 'none'.  Products without a lookup brand are left out; NaN and
    infinite revenue counts 0.  Sales are summed per product and day first, and
    each day looks up one merged range of ad days of its product and one of its brand.
    """
    revenue = F.col("revenue_per_sales").cast("double")
    finite = F.when(F.abs(revenue) < float("inf"), revenue).otherwise(0.0)
    daily = sales.groupBy("product_id", "sales_year", F.col("sales_transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(finite).alias("revenue"))
    daily = with_seed_brand(daily, seed).where(F.col("brand").isNotNull())
    named = ads.select("product_id", F.lower(strip_ws(F.col("brand"))).alias("brand"), "advertisement_timestamp")
    for key, flag in (("product_id", "own"), ("brand", "halo")):
        ranges = covered_ranges(named, [key], "advertisement_timestamp", days).withColumn(flag, F.lit(True)).alias("r")
        held = (F.col(f"d.{key}") == F.col(f"r.{key}")) & F.col("d.day").between(F.col("r.first_day"), F.col("r.last_day"))
        daily = daily.alias("d").join(ranges, held, "left").select("d.*", f"r.{flag}")
    support = F.when(F.col("own"), "product").when(F.col("halo"), "brand").otherwise("none")
    return daily.groupBy("brand", "sales_year", support.alias("ad_support")).agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))


def rep_growth_drivers(sales: DataFrame) -> DataFrame:
    """Split each rep's revenue change since their previous year with sales into four parts that add up to it.

    Products sold only in the later year are gained, those sold only in the
    earlier one are lost.  For products sold in both, the change in the number
    of sales counts at the earlier average revenue, and the change in average
    revenue at the later number of sales.  NULL reps are one rep, NULL products
    one product; NaN and infinite revenue counts 0.
    """
    rep, year = "sales_representative_id", "sales_year"
    sold = sales.groupBy(rep, "product_id", year).agg(
        F.count(F.lit(1)).alias("n"), F.sum(finite_or_zero("revenue_per_sales")).alias("revenue"))
    years = Window.partitionBy(rep).orderBy(year)
    neighbours = sold.select(rep, year).distinct().select(
        F.col(rep).alias("of_rep"), F.col(year).alias("of_year"), F.lag(year).over(years).alias("previous_year"),
        F.lead(year).over(years).alias("next_year"))
    same_year = F.col(rep).eqNullSafe(F.col("of_rep")) & (F.col(year) == F.col("of_year"))
    placed = sold.join(broadcast_if_small(neighbours), same_year)
    # a year's sales are the later side of its own change and the earlier side of the next year's
    later = F.struct(F.col(year).alias("y"), F.col("previous_year").alias("p"), F.lit(True).alias("later"))
    earlier = F.struct(F.col("next_year").alias("y"), F.col(year).alias("p"), F.lit(False).alias("later"))
    sides = placed.select(rep, "product_id", "n", "revenue", F.explode(F.array(later, earlier)).alias("side")).where(
        "side.y is not null and side.p is not null")

    def total(column: str, is_later: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side.later") == is_later, F.col(column))), F.lit(0))

    change = sides.groupBy(rep, "product_id", F.col("side.y").alias(year), F.col("side.p").alias("previous_year")).agg(
        total("n", True).alias("n"), total("n", False).alias("old_n"),
        total("revenue", True).alias("revenue"), total("revenue", False).alias("old_revenue"))
    n, old_n, revenue, old_revenue = (F.col(c) for c in ("n", "old_n", "revenue", "old_revenue"))
    gained, lost, average = old_n == 0, n == 0, F.try_divide(old_revenue, old_n)
    none = F.lit(0.0)
    return change.groupBy(rep, year, "previous_year").agg(
        F.sum(revenue - old_revenue).alias("revenue_change"),
        F.sum(F.when(gained, revenue).otherwise(none)).alias("gained_products"),
        F.sum(F.when(lost, -old_revenue).otherwise(none)).alias("lost_products"),
        F.sum(F.when(gained | lost, none).otherwise((n - old_n) * average)).alias("volume_effect"),
        F.sum(F.when(gained | lost, none).otherwise(revenue - n * average)).alias("value_effect"))
