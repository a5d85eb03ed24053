"""The warehouse's reports over the final tables.

* yearly revenue growth per rep and per product;
* same-day ad impact per sale copy;
* 7-day lookback attribution with first/last touch ranks per product;
* variants that attach the rep stint in force on the sale date instead of
  repeating a sale once per stint, and per-sale ranks.

The four standard reports take `within`, columns that all their tables carry:
each combination of their values is then reported on its own, as if its rows
were the whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import click_through_rate, growth_pct
from tallyhouse.operators.joins import attach_in_force, broadcast_if_small, lookback_join
from tallyhouse.operators.ranking import ranks_by_group

LOOKBACK_DAYS = 7


# ---------------------------------------------------------------- growth


def yearly_growth(
    sales: DataFrame, key: str, total_name: str, prev_name: str, consecutive_only: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Revenue per (key, sales_year) with the previous year's total and growth %.

    By default the previous year is the key's previous year *that has a row*
    (2024 compares with 2022 when 2023 is missing).  With `consecutive_only`
    it is exactly sales_year - 1, NULL when that year has no row.  Totals are
    sums of revenue as doubles; the window runs over the small yearly table.
    """
    yearly = sales.groupBy(*within, key, "sales_year").agg(
        F.sum(F.col("revenue_per_sales").cast("double")).alias(total_name)
    )
    w = Window.partitionBy(*within, key).orderBy("sales_year")
    prev = F.lag(total_name).over(w)
    if consecutive_only:
        prev = F.when(F.lag("sales_year").over(w) == F.col("sales_year") - 1, prev)
    return yearly.withColumn(prev_name, prev).withColumn(
        "yoy_growth_percentage", growth_pct(total_name, prev_name)
    )


def revenue_by_sales_rep_with_yoy_growth(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Yearly revenue per rep id (NULL ids form one key) with growth."""
    return yearly_growth(
        sales, "sales_representative_id", "total_revenue_by_sales_rep", "prev_year_revenue_by_sales_rep", within=within
    )


def revenue_per_product_with_yoy_growth(
    sales: DataFrame, consecutive_only: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Yearly revenue per product id (compared exactly) with growth."""
    return yearly_growth(sales, "product_id", "total_revenue_per_product", "prev_year_revenue", consecutive_only, within)


# ---------------------------------------------------------------- ad impact


def daily_ad_totals(ads: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """64-bit impression and click sums per (product_id, calendar day of the ad time)."""
    return ads.groupBy(
        *within, F.col("product_id"), F.col("advertisement_timestamp").cast("date").alias("sales_transaction_date")
    ).agg(
        F.sum(F.col("advertisment_impression").cast("long")).alias("total_impressions"),
        F.sum(F.col("user_clicks_on_ad").cast("long")).alias("total_clicks"),
    )


def with_copies(sales: DataFrame, stints: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `__copies`: how many times joining a sale with its rep's stints repeats it, once without any."""
    known = stints.where(F.col("sales_representative_id").isNotNull())
    copies = known.groupBy(*within, "sales_representative_id").agg(F.count(F.lit(1)).alias("__copies"))
    return sales.join(broadcast_if_small(copies), [*within, "sales_representative_id"], "left").withColumn(
        "__copies", F.coalesce(F.col("__copies"), F.lit(1)).cast("long")
    )


def ad_impact_on_sales(sales: DataFrame, ads: DataFrame, stints: DataFrame) -> DataFrame:
    """The rows of `exposed_sales`, newest sales first."""
    return exposed_sales(sales, ads, stints).orderBy(
        F.col("sales_transaction_date").desc(), "product_id", "sales_representative_id", "revenue_per_sales")


def exposed_sales(sales: DataFrame, ads: DataFrame, stints: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sale copies on product-days with ad impressions, beside that day's ad totals.

    A sale is repeated once per stint of its rep (stint dates ignored; once if
    the rep has none).  Rather than materialising the copies before the
    aggregation, each sale carries its copy count as a weight: product-day
    revenue and copy counts are weighted sums, and the copies are generated
    only for the output rows.  Product-days without impressions are removed
    before the join, which makes it an inner join.
    """
    day = [*within, "product_id", "sales_transaction_date"]
    weighted = with_copies(sales, stints, within)
    exposed = daily_ad_totals(ads, within).where(F.col("total_impressions") > 0)
    per_day = weighted.groupBy(*day).agg(
        F.sum(F.col("revenue_per_sales").cast("double") * F.col("__copies")).alias("total_revenue"),
        F.sum("__copies").alias("__day_copies"),
    )
    per_day = per_day.join(exposed, day)
    rows = weighted.join(broadcast_if_small(per_day), day)
    rows = rows.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
    return rows.select(
        *day,
        "sales_representative_id",
        "revenue_per_sales",
        "total_impressions",
        "total_clicks",
        click_through_rate("total_clicks", "total_impressions").alias("click_through_rate"),
        "total_revenue",
        (F.col("total_impressions") * F.col("__day_copies")).alias("impressions_on_sales_day"),
    )


def ad_impact_stint_in_force(sales: DataFrame, ads: DataFrame, stints: DataFrame) -> DataFrame:
    """Ad impact with each sale once, beside the team of the stint in force on its date."""
    exposed = daily_ad_totals(ads).where(F.col("total_impressions") > 0)
    per_day = sales.groupBy("product_id", "sales_transaction_date").agg(
        F.sum(F.col("revenue_per_sales").cast("double")).alias("total_revenue"),
        F.count(F.lit(1)).alias("__day_sales"),
    ).join(exposed, ["product_id", "sales_transaction_date"])
    with_team = attach_in_force(
        sales, "sales_representative_id", "sales_transaction_date", stints,
        "sales_representative_id", "sales_rep_start_date", "sales_rep_end_date", ["sales_representative_team"],
    )
    rows = with_team.join(broadcast_if_small(per_day), ["product_id", "sales_transaction_date"])
    return rows.select(
        "sales_transaction_id",
        "product_id",
        "sales_transaction_date",
        "sales_representative_id",
        "sales_representative_team",
        "revenue_per_sales",
        "total_impressions",
        "total_clicks",
        click_through_rate("total_clicks", "total_impressions").alias("click_through_rate"),
        "total_revenue",
        (F.col("total_impressions") * F.col("__day_sales")).alias("impressions_on_sales_day"),
    )


# ---------------------------------------------------------------- attribution

SALE_COLUMNS = ["sales_transaction_id", "product_id", "sales_transaction_date", "revenue_per_sales",
                "sales_representative_id"]
AD_COLUMNS = ["advertisement_id", "product_id", "advertisement_timestamp", "advertisment_impression",
              "user_clicks_on_ad"]
TOUCH_COLUMNS = ["first_touch", "last_touch"]
#: Most sales or ads of one product and day that travel as one row.
LIST_LENGTH = 64


def product_days(sales: DataFrame) -> DataFrame:
    """Sale count and revenue per known product and sale day."""
    return sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "sales_transaction_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("revenue_per_sales").cast("double")).alias("revenue"))


def reached_days(ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each ad of a known product once per sale day it qualifies for.

    A sale day qualifies when its midnight is in [ad time, ad time + `days`
    days], whichever sale it is, so credit can be worked out per (product, day)
    without pairing single sales with ads.  `days_after` counts the calendar
    days from the ad's to the sale's.
    """
    day = F.col("advertisement_timestamp").cast("date")
    first = F.when(F.col("advertisement_timestamp") == day.cast("timestamp_ntz"), 0).otherwise(1)
    known = ads.where(F.col("advertisement_timestamp").isNotNull() & F.col("product_id").isNotNull() & (first <= days))
    return known.withColumn("days_after", F.explode(F.sequence(first, F.lit(days)))).withColumn(
        "sales_transaction_date", F.date_add(day, F.col("days_after")))


def in_lists(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per `keys` and up to `LIST_LENGTH` of their rows, whose other columns are the entries of the list `name`.

    A key with more rows gets several lists, numbered by `<name>_list`.
    """
    entry = [c for c in rows.columns if c not in keys]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(entry[0]))
    numbered = rows.withColumn(f"{name}_list", F.floor((number - 1) / LIST_LENGTH))
    return numbered.groupBy(*keys, f"{name}_list").agg(F.collect_list(F.struct(*entry)).alias(name))


def with_ranked_ads(
    sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS, within: Sequence[str] = (), per_sale: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Each sale with every ad that qualifies for it, and the pair's first and last touch rank in its product.

    Which ads qualify, and in which order, depends only on a sale's product and
    day.  So the ads are listed and ranked for each product and day with sales.
    A list entry counts as many times as the day has sales.  A day without ads
    has one entry with NULL ad columns.  With `per_sale`, an ad is ranked among those of its sale only.

    There are far more pairs than sales and ads: ten times the rows of both make
    a hundred times the pairs.  Only lists of sales and lists of ads are
    shuffled, joined and, if `ordered` by product and day, sorted.  The
    pairs come last, while the result is read, and are never stored.
    """
    group, day = [*within, "product_id"], "sales_transaction_date"
    shown = lookback_join(
        sales.groupBy(*group, day).agg(F.count(F.lit(1)).alias("__sales")), ads.select(*within, *AD_COLUMNS), day,
        "advertisement_timestamp", group, days=days, how="left")
    if per_sale:
        of_sale = Window.partitionBy(*group, day)
        for touch, order in zip(TOUCH_COLUMNS, (F.asc, F.desc)):
            shown = shown.withColumn(touch, F.rank().over(of_sale.orderBy(order("advertisement_timestamp"))).cast("long"))
    else:
        shown = ranks_by_group(
            shown.withColumn("__group", F.struct(*group)) if within else shown, "__group" if within else "product_id",
            "advertisement_timestamp", day, *TOUCH_COLUMNS, weight="__sales")
    sold, shown = in_lists(sales, [*group, day], "sale"), in_lists(shown.drop("__group", "__sales"), [*group, day], "ad")
    same_day = [sold[c].eqNullSafe(shown[c]) for c in (*group, day)]  # sales without a product have a list too
    lists = sold.join(shown, same_day).select(*[sold[c] for c in (*group, day)], "sale_list", "sale", "ad_list", "ad")
    if ordered:
        # a fixed number of tasks: by their size, the lists would go to few tasks, which then make all pairs
        order = [F.col(c).asc_nulls_last() for c in (*group, day, "sale_list", "ad_list")]
        tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lists = lists.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    pairs = lists.select(*group, day, F.explode("sale").alias("sale"), "ad").select(*group, day, "sale", F.explode("ad").alias("ad"))
    return pairs.select(*group, day, "sale.*", "ad.*")


ATTRIBUTION_COLUMNS = [
    "sales_transaction_id", "product_id", "sales_transaction_date", "revenue_per_sales", "advertisement_id",
    "advertisment_impression", "user_clicks_on_ad", "sales_representative_id", "sales_representative_name",
    "click_through_rate",
]


def touch_attribution(sales: DataFrame, ads: DataFrame, stints: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The rows of `attributed_sales`, by product and sale date."""
    return attributed_sales(sales, ads, stints, days, ordered=True)


def with_each_stint(sales: DataFrame, stints: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Each sale once per stint of its rep, whose id and name it takes; once with NULLs when the rep has none."""
    reps = broadcast_if_small(stints.select(
        *within, "sales_representative_id", F.col("sales_representative_id").alias("__stint_rep"), "sales_representative_name"))
    repeated = sales.select(*within, *SALE_COLUMNS).join(reps, [*within, "sales_representative_id"], "left")
    return repeated.withColumn("sales_representative_id", F.col("__stint_rep")).select(
        *within, *SALE_COLUMNS, "sales_representative_name")


def attributed_sales(
    sales: DataFrame, ads: DataFrame, stints: DataFrame, days: int = LOOKBACK_DAYS, within: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Every (sale, qualifying ad) pair, repeated per stint of the sale's rep,
    with first/last touch ranks per product.

    Rep id and name come from the stint side (NULL when the rep has no stint).
    Ranks order a product's rows by ad time (NULL last) then sale date,
    ascending for first touch and descending for last touch, with gaps; the
    copies made by the stint fan-out count.
    """
    pairs = with_ranked_ads(with_each_stint(sales, stints, within), ads, days, within, ordered=ordered)
    return _with_rate(pairs).select(*within, *ATTRIBUTION_COLUMNS, *TOUCH_COLUMNS)


def _with_rate(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("click_through_rate", click_through_rate("user_clicks_on_ad", "advertisment_impression"))


def counted_attribution(sales: DataFrame, ads: DataFrame, stints: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The sale and rep columns of `attributed_sales`, with the number of its rows that hold them as `rows`.

    A sale's rows differ only in their ads, so whoever asks about the other columns needs no pairs.
    """
    day = ["product_id", "sales_transaction_date"]
    reached = reached_days(ads, days).groupBy(*day).agg(F.count(F.lit(1)).alias("rows"))
    return with_each_stint(sales, stints).join(reached, day, "left").fillna(1, ["rows"])


def attribution_stint_in_force(
    sales: DataFrame, ads: DataFrame, stints: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribution with each sale joined to the stint in force on its date."""
    named = attach_in_force(
        sales.select(*SALE_COLUMNS), "sales_representative_id", "sales_transaction_date", stints,
        "sales_representative_id", "sales_rep_start_date", "sales_rep_end_date",
        {"sales_representative_id": "__stint_rep", "sales_representative_name": "sales_representative_name"},
    ).withColumn("sales_representative_id", F.col("__stint_rep")).drop("__stint_rep")
    return _with_rate(with_ranked_ads(named, ads, days)).select(*ATTRIBUTION_COLUMNS, *TOUCH_COLUMNS)


def attribution_per_sale_ranks(sales: DataFrame, ads: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per sale, rank its qualifying ads by time: first and last touch, ties shared."""
    return with_ranked_ads(sales.select(*SALE_COLUMNS), ads, days, per_sale=True).select(
        "sales_transaction_id", "product_id", "sales_transaction_date", "revenue_per_sales", "advertisement_id",
        "advertisement_timestamp", *TOUCH_COLUMNS)


def sales_stint_in_force(sales: DataFrame, stints: DataFrame) -> DataFrame:
    """Each final sale with the start, team and region of its rep's stint in force."""
    joined = attach_in_force(
        sales, "sales_representative_id", "sales_transaction_date", stints,
        "sales_representative_id", "sales_rep_start_date", "sales_rep_end_date",
        ["sales_rep_start_date", "sales_representative_team", "sales_representative_region"],
    )
    return joined.select(
        "sales_transaction_id",
        "product_id",
        "sales_representative_id",
        "sales_transaction_date",
        "revenue_per_sales",
        "sales_rep_start_date",
        "sales_representative_team",
        "sales_representative_region",
    )
