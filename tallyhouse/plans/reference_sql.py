"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each constant is a self-contained query over the delivered tables registered
as views under their own names (`sales_feed`, `dsp_feed`, `crm_feed`,
`brand_seed`).  The tests run them in DuckDB and compare the rows with the
Spark jobs of the same name.  They restate the rules declaratively; they are
not used by the jobs themselves.
"""

from __future__ import annotations


def _date(col: str) -> str:
    """Delivered date text -> DATE, NULL unless a real YYYY-MM-DD (optionally with a time)."""
    s = f"replace(trim({col}, ' '), '/', '-')"
    return (
        f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({s} AS DATE) "
        f"WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
        f"AND TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN TRY_CAST(substr({s}, 1, 10) AS DATE) END"
    )


def _ad_time(col: str) -> str:
    s = f"replace(trim({col}, ' '), '/', '-')"
    local = f"replace(regexp_extract({s}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)?)', 1), 'T', ' ')"
    return (
        f"CASE WHEN regexp_full_match({s}, "
        f"'\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?') "
        f"THEN TRY_CAST({local} AS TIMESTAMP) END"
    )


# Final layer of a full build: staging winners per key, then validation.
FINAL_LAYER = f"""
s_staged AS (
  SELECT transaction_id AS sales_transaction_id, product_id, rep_id AS sales_representative_id,
         {_date('date')} AS sales_transaction_date,
         CASE WHEN isnan(revenue) OR isinf(revenue) THEN CAST(revenue AS FLOAT) ELSE TRY_CAST(revenue AS FLOAT) END
           AS revenue_per_sales,
         revenue AS delivered_revenue, part_created
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY part_created DESC,
          product_id DESC NULLS LAST, rep_id DESC NULLS LAST, date DESC NULLS LAST, revenue DESC NULLS LAST) AS rn
        FROM sales_feed) WHERE rn = 1
),
final_sales AS (
  SELECT sales_transaction_id, product_id, sales_representative_id, sales_transaction_date,
         CAST(year(sales_transaction_date) AS BIGINT) AS sales_year,
         CAST(month(sales_transaction_date) AS BIGINT) AS sales_month,
         revenue_per_sales, delivered_revenue, part_created
  FROM s_staged
  WHERE sales_transaction_id IS NOT NULL AND sales_transaction_date IS NOT NULL AND revenue_per_sales IS NOT NULL
),
a_staged AS (
  SELECT ad_id AS advertisement_id, lower(brand) AS brand, product_id,
         {_ad_time('timestamp')} AS advertisement_timestamp,
         TRY_CAST(impressions AS INTEGER) AS advertisment_impression,
         TRY_CAST(clicks AS INTEGER) AS user_clicks_on_ad, part_created
  FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY part_created DESC, brand DESC NULLS LAST,
          product_id DESC NULLS LAST, timestamp DESC NULLS LAST, impressions DESC NULLS LAST,
          clicks DESC NULLS LAST) AS rn
        FROM dsp_feed) WHERE rn = 1
),
final_dsp AS (
  SELECT *, COALESCE(CAST(user_clicks_on_ad AS DOUBLE) / NULLIF(CAST(advertisment_impression AS DOUBLE), 0), 0.0)
              AS click_through_rate
  FROM a_staged
  WHERE advertisement_id IS NOT NULL AND advertisement_timestamp IS NOT NULL
    AND advertisment_impression IS NOT NULL AND user_clicks_on_ad IS NOT NULL
),
r_parsed AS (SELECT *, {_date('start_date')} AS p_start, {_date('end_date')} AS p_end FROM crm_feed),
r_staged AS (
  SELECT rep_id AS sales_representative_id, rep_name AS sales_representative_name,
         team AS sales_representative_team, COALESCE(NULLIF(region, ''), 'Unknown') AS sales_representative_region,
         p_start AS sales_rep_start_date, p_end AS sales_rep_end_date, part_created
  FROM (SELECT *, row_number() OVER (PARTITION BY rep_id, p_start ORDER BY part_created DESC,
          rep_name DESC NULLS LAST, team DESC NULLS LAST, region DESC NULLS LAST, start_date DESC NULLS LAST,
          end_date DESC NULLS LAST) AS rn
        FROM r_parsed) WHERE rn = 1
),
final_reps AS (
  SELECT sales_representative_id, sales_representative_name, sales_representative_team,
         sales_representative_region, sales_rep_start_date, sales_rep_end_date,
         CASE WHEN lead(sales_rep_start_date) OVER (PARTITION BY sales_representative_id
                                                    ORDER BY sales_rep_start_date) IS NOT NULL
               AND (sales_rep_end_date IS NULL OR sales_rep_end_date > sales_rep_start_date)
              THEN true ELSE false END AS is_team_overlapping
  FROM r_staged WHERE sales_rep_start_date IS NOT NULL
)"""

_ROUND2 = "round({x} * 100) / 100 + 0.0"


def _growth(total: str, prev: str) -> str:
    return f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL ELSE {_ROUND2.format(x=f'({total} - {prev}) / {prev} * 100')} END"


REVENUE_BY_SALES_REP_WITH_YOY_GROWTH = f"""
WITH {FINAL_LAYER},
y AS (SELECT sales_representative_id, sales_year, SUM(CAST(revenue_per_sales AS DOUBLE)) AS t
      FROM final_sales GROUP BY ALL),
p AS (SELECT *, lag(t) OVER (PARTITION BY sales_representative_id ORDER BY sales_year) AS pv FROM y)
SELECT sales_representative_id, sales_year, t AS total_revenue_by_sales_rep,
       pv AS prev_year_revenue_by_sales_rep, {_growth('t', 'pv')} AS yoy_growth_percentage
FROM p"""

REVENUE_PER_PRODUCT_WITH_YOY_GROWTH = f"""
WITH {FINAL_LAYER},
y AS (SELECT product_id, sales_year, SUM(CAST(revenue_per_sales AS DOUBLE)) AS t FROM final_sales GROUP BY ALL),
p AS (SELECT *, lag(t) OVER (PARTITION BY product_id ORDER BY sales_year) AS pv FROM y)
SELECT product_id, sales_year, t AS total_revenue_per_product, pv AS prev_year_revenue,
       {_growth('t', 'pv')} AS yoy_growth_percentage
FROM p"""

PRODUCT_GROWTH_CONSECUTIVE_YEARS = f"""
WITH {FINAL_LAYER},
y AS (SELECT product_id, sales_year, SUM(CAST(revenue_per_sales AS DOUBLE)) AS t FROM final_sales GROUP BY ALL),
p AS (SELECT y.*, prev.t AS pv FROM y LEFT JOIN y AS prev
        ON prev.product_id IS NOT DISTINCT FROM y.product_id AND prev.sales_year = y.sales_year - 1)
SELECT product_id, sales_year, t AS total_revenue_per_product, pv AS prev_year_revenue,
       {_growth('t', 'pv')} AS yoy_growth_percentage
FROM p"""

AD_IMPACT_ON_SALES = f"""
WITH {FINAL_LAYER},
daily AS (SELECT product_id, CAST(advertisement_timestamp AS DATE) AS d,
                 CAST(SUM(advertisment_impression) AS BIGINT) AS total_impressions,
                 CAST(SUM(user_clicks_on_ad) AS BIGINT) AS total_clicks
          FROM final_dsp GROUP BY ALL),
copies AS (SELECT s.* FROM final_sales s LEFT JOIN final_reps r
             ON s.sales_representative_id = r.sales_representative_id),
joined AS (SELECT c.*, d.total_impressions, d.total_clicks FROM copies c
           LEFT JOIN daily d ON c.product_id = d.product_id AND c.sales_transaction_date = d.d),
w AS (SELECT *, SUM(CAST(revenue_per_sales AS DOUBLE)) OVER (PARTITION BY product_id, sales_transaction_date) AS total_revenue,
             COUNT(*) OVER (PARTITION BY product_id, sales_transaction_date) AS n FROM joined)
SELECT product_id, sales_transaction_date, sales_representative_id, revenue_per_sales, total_impressions,
       total_clicks, CAST(total_clicks AS DOUBLE) / total_impressions AS click_through_rate, total_revenue,
       CAST(total_impressions * n AS BIGINT) AS impressions_on_sales_day
FROM w WHERE total_impressions > 0"""

_PAIRS = """
pairs AS (
  SELECT s.sales_transaction_id, s.product_id, s.sales_transaction_date, s.revenue_per_sales,
         s.sales_representative_id AS sale_rep, a.advertisement_id, a.advertisement_timestamp,
         a.advertisment_impression, a.user_clicks_on_ad
  FROM final_sales s LEFT JOIN final_dsp a
    ON s.product_id = a.product_id
   AND a.advertisement_timestamp <= CAST(s.sales_transaction_date AS TIMESTAMP)
   AND CAST(s.sales_transaction_date AS TIMESTAMP) <= a.advertisement_timestamp + INTERVAL 7 DAY
)"""

_ATTRIBUTION_SELECT = """
SELECT sales_transaction_id, product_id, sales_transaction_date, revenue_per_sales, advertisement_id,
       advertisment_impression, user_clicks_on_ad, sales_representative_id, sales_representative_name,
       COALESCE(CAST(user_clicks_on_ad AS DOUBLE) / NULLIF(CAST(advertisment_impression AS DOUBLE), 0), 0.0)
         AS click_through_rate,
       CAST(rank() OVER (PARTITION BY product_id ORDER BY advertisement_timestamp ASC NULLS LAST,
                         sales_transaction_date ASC) AS BIGINT) AS first_touch,
       CAST(rank() OVER (PARTITION BY product_id ORDER BY advertisement_timestamp DESC NULLS LAST,
                         sales_transaction_date DESC) AS BIGINT) AS last_touch
FROM fanned"""

TOUCH_ATTRIBUTION = f"""
WITH {FINAL_LAYER}, {_PAIRS},
fanned AS (SELECT p.*, r.sales_representative_id, r.sales_representative_name FROM pairs p
           LEFT JOIN final_reps r ON p.sale_rep = r.sales_representative_id)
{_ATTRIBUTION_SELECT}"""

_IN_FORCE = """
in_force AS (
  SELECT * FROM (
    SELECT s.sales_transaction_id AS f_id, r.*, row_number() OVER (PARTITION BY s.sales_transaction_id
                                                           ORDER BY r.sales_rep_start_date DESC) AS rn
    FROM final_sales s JOIN final_reps r
      ON s.sales_representative_id = r.sales_representative_id
     AND r.sales_rep_start_date <= s.sales_transaction_date
     AND (r.sales_rep_end_date IS NULL OR s.sales_transaction_date <= r.sales_rep_end_date)
  ) WHERE rn = 1
)"""

ATTRIBUTION_STINT_IN_FORCE = f"""
WITH {FINAL_LAYER}, {_PAIRS}, {_IN_FORCE},
fanned AS (SELECT p.*, i.sales_representative_id, i.sales_representative_name FROM pairs p
           LEFT JOIN in_force i ON p.sales_transaction_id = i.f_id)
{_ATTRIBUTION_SELECT}"""

ATTRIBUTION_PER_SALE_RANKS = f"""
WITH {FINAL_LAYER}, {_PAIRS}
SELECT sales_transaction_id, product_id, sales_transaction_date, revenue_per_sales, advertisement_id,
       advertisement_timestamp,
       CAST(rank() OVER (PARTITION BY sales_transaction_id ORDER BY advertisement_timestamp ASC) AS BIGINT) AS first_touch,
       CAST(rank() OVER (PARTITION BY sales_transaction_id ORDER BY advertisement_timestamp DESC) AS BIGINT) AS last_touch
FROM pairs"""

SALES_STINT_IN_FORCE = f"""
WITH {FINAL_LAYER}, {_IN_FORCE}
SELECT s.sales_transaction_id, s.product_id, s.sales_representative_id, s.sales_transaction_date,
       s.revenue_per_sales, i.sales_rep_start_date, i.sales_representative_team, i.sales_representative_region
FROM final_sales s LEFT JOIN in_force i ON s.sales_transaction_id = i.f_id"""

AD_IMPACT_STINT_IN_FORCE = f"""
WITH {FINAL_LAYER}, {_IN_FORCE},
daily AS (SELECT product_id, CAST(advertisement_timestamp AS DATE) AS d,
                 CAST(SUM(advertisment_impression) AS BIGINT) AS total_impressions,
                 CAST(SUM(user_clicks_on_ad) AS BIGINT) AS total_clicks
          FROM final_dsp GROUP BY ALL),
w AS (SELECT s.*, i.sales_representative_team,
             SUM(CAST(s.revenue_per_sales AS DOUBLE)) OVER (PARTITION BY s.product_id, s.sales_transaction_date) AS total_revenue,
             COUNT(*) OVER (PARTITION BY s.product_id, s.sales_transaction_date) AS n
      FROM final_sales s LEFT JOIN in_force i ON s.sales_transaction_id = i.f_id)
SELECT w.sales_transaction_id, w.product_id, w.sales_transaction_date, w.sales_representative_id,
       w.sales_representative_team, w.revenue_per_sales, d.total_impressions, d.total_clicks,
       CAST(d.total_clicks AS DOUBLE) / d.total_impressions AS click_through_rate, w.total_revenue,
       CAST(d.total_impressions * w.n AS BIGINT) AS impressions_on_sales_day
FROM w JOIN daily d ON w.product_id = d.product_id AND w.sales_transaction_date = d.d
WHERE d.total_impressions > 0"""

MONTHLY_REVENUE_BY_PRODUCT = f"""
WITH {FINAL_LAYER}
SELECT product_id, sales_year, sales_month, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue,
       COUNT(*) AS sales, COUNT(*) FILTER (WHERE revenue_per_sales < 0) AS refunds
FROM final_sales GROUP BY ALL"""

REVENUE_BY_TEAM_REGION = f"""
WITH {FINAL_LAYER}, {_IN_FORCE}
SELECT CAST(year(s.sales_transaction_date) AS BIGINT) AS sales_year, i.sales_representative_team,
       i.sales_representative_region, SUM(CAST(s.revenue_per_sales AS DOUBLE)) AS revenue, COUNT(*) AS sales
FROM final_sales s LEFT JOIN in_force i ON s.sales_transaction_id = i.f_id GROUP BY ALL"""

BRAND_REVENUE_YOY = f"""
WITH {FINAL_LAYER},
y AS (SELECT lower(trim(b.brand)) AS brand, s.sales_year, SUM(CAST(s.revenue_per_sales AS DOUBLE)) AS t
      FROM final_sales s LEFT JOIN brand_seed b ON s.product_id = b.product_id GROUP BY ALL),
p AS (SELECT *, lag(t) OVER (PARTITION BY brand ORDER BY sales_year) AS pv FROM y)
SELECT brand, sales_year, t AS total_revenue, pv AS prev_year_revenue, {_growth('t', 'pv')} AS yoy_growth_percentage
FROM p"""

TOP_PRODUCTS_BY_YEAR = f"""
WITH {FINAL_LAYER},
t AS (SELECT sales_year, product_id, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue FROM final_sales
      WHERE product_id IS NOT NULL GROUP BY ALL HAVING NOT isnan(SUM(CAST(revenue_per_sales AS DOUBLE)))),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY sales_year ORDER BY revenue DESC) AS BIGINT) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10"""

UNKNOWN_REP_SALES = f"""
WITH {FINAL_LAYER}
SELECT sales_representative_id, COUNT(*) AS sales, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue
FROM final_sales s
WHERE NOT EXISTS (SELECT 1 FROM final_reps r WHERE r.sales_representative_id = s.sales_representative_id)
GROUP BY ALL"""

UNATTRIBUTED_SALES_BY_MONTH = f"""
WITH {FINAL_LAYER},
m AS (SELECT s.*, EXISTS (SELECT 1 FROM final_dsp a WHERE a.product_id = s.product_id
        AND a.advertisement_timestamp <= CAST(s.sales_transaction_date AS TIMESTAMP)
        AND CAST(s.sales_transaction_date AS TIMESTAMP) <= a.advertisement_timestamp + INTERVAL 7 DAY) AS hit
      FROM final_sales s WHERE s.product_id IS NOT NULL)
SELECT product_id, sales_year, sales_month, COUNT(*) AS sales, COUNT(*) FILTER (WHERE hit) AS attributed_sales,
       COALESCE(SUM(CAST(revenue_per_sales AS DOUBLE)) FILTER (WHERE NOT hit), 0.0) AS unattributed_revenue
FROM m GROUP BY ALL"""

LINEAR_ATTRIBUTION_BY_AD = f"""
WITH {FINAL_LAYER}, {_PAIRS},
k AS (SELECT *, CAST(revenue_per_sales AS DOUBLE) / COUNT(*) OVER (PARTITION BY sales_transaction_id) AS share
      FROM pairs WHERE advertisement_id IS NOT NULL)
SELECT advertisement_id, product_id, COUNT(*) AS sales, SUM(share) AS attributed_revenue FROM k GROUP BY ALL"""

FIRST_LAST_TOUCH_CREDIT = f"""
WITH {FINAL_LAYER}, {_PAIRS},
k AS (SELECT *, row_number() OVER (PARTITION BY sales_transaction_id ORDER BY advertisement_timestamp, advertisement_id) AS f,
             row_number() OVER (PARTITION BY sales_transaction_id ORDER BY advertisement_timestamp DESC, advertisement_id) AS l
      FROM pairs WHERE advertisement_id IS NOT NULL)
SELECT advertisement_id, COUNT(*) FILTER (WHERE f = 1) AS first_touch_sales,
       COALESCE(SUM(CAST(revenue_per_sales AS DOUBLE)) FILTER (WHERE f = 1), 0.0) AS first_touch_revenue,
       COUNT(*) FILTER (WHERE l = 1) AS last_touch_sales,
       COALESCE(SUM(CAST(revenue_per_sales AS DOUBLE)) FILTER (WHERE l = 1), 0.0) AS last_touch_revenue
FROM k WHERE f = 1 OR l = 1 GROUP BY ALL"""

ATTRIBUTION_WINDOW_SENSITIVITY = f"""
WITH {FINAL_LAYER},
w(n) AS (VALUES (1), (3), (7), (14), (30)),
s AS (SELECT * FROM final_sales WHERE product_id IS NOT NULL),
p AS (SELECT w.n, s.sales_transaction_id FROM w, s JOIN final_dsp a ON a.product_id = s.product_id
      WHERE a.advertisement_timestamp <= CAST(s.sales_transaction_date AS TIMESTAMP)
        AND CAST(s.sales_transaction_date AS TIMESTAMP) <= a.advertisement_timestamp + to_days(CAST(w.n AS INTEGER)))
SELECT CAST(w.n AS BIGINT) AS window_days, (SELECT COUNT(*) FROM s) AS sales,
       (SELECT COUNT(DISTINCT sales_transaction_id) FROM p WHERE p.n = w.n) AS matched_sales,
       (SELECT COUNT(*) FROM p WHERE p.n = w.n) AS pairs
FROM w"""

PRODUCT_DAY_AD_IMPACT = f"""
WITH {FINAL_LAYER},
ds AS (SELECT product_id, sales_transaction_date AS day, COUNT(*) AS sales,
              SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue
       FROM final_sales WHERE product_id IS NOT NULL GROUP BY ALL),
da AS (SELECT product_id, CAST(advertisement_timestamp AS DATE) AS day,
              CAST(SUM(advertisment_impression) AS BIGINT) AS impressions, CAST(SUM(user_clicks_on_ad) AS BIGINT) AS clicks
       FROM final_dsp WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(ds.product_id, da.product_id) AS product_id, COALESCE(ds.day, da.day) AS day,
       COALESCE(ds.sales, 0) AS sales, COALESCE(ds.revenue, 0.0) AS revenue,
       COALESCE(da.impressions, 0) AS impressions, COALESCE(da.clicks, 0) AS clicks,
       COALESCE(CAST(COALESCE(da.clicks, 0) AS DOUBLE) / NULLIF(COALESCE(da.impressions, 0), 0), 0.0) AS click_through_rate
FROM ds FULL OUTER JOIN da ON ds.product_id = da.product_id AND ds.day = da.day"""

ROLLING_CTR_7DAY = f"""
WITH {FINAL_LAYER},
da AS (SELECT product_id, CAST(advertisement_timestamp AS DATE) AS ad_date,
              CAST(SUM(advertisment_impression) AS BIGINT) AS i, CAST(SUM(user_clicks_on_ad) AS BIGINT) AS c
       FROM final_dsp WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT a.product_id, a.ad_date, CAST(SUM(b.i) AS BIGINT) AS impressions_7d, CAST(SUM(b.c) AS BIGINT) AS clicks_7d,
       COALESCE(CAST(SUM(b.c) AS DOUBLE) / NULLIF(SUM(b.i), 0), 0.0) AS ctr_7d
FROM da a JOIN da b ON a.product_id = b.product_id AND b.ad_date BETWEEN a.ad_date - 6 AND a.ad_date
GROUP BY a.product_id, a.ad_date"""

CTR_RANGE_VIOLATIONS = f"""
WITH {FINAL_LAYER}
SELECT advertisement_id, advertisment_impression, user_clicks_on_ad, click_through_rate
FROM final_dsp WHERE click_through_rate < 0 OR click_through_rate > 1"""

AD_BRAND_SEED_MISMATCH = f"""
WITH {FINAL_LAYER}
SELECT a.advertisement_id, a.product_id, a.brand AS ad_brand, b.brand AS seed_brand
FROM final_dsp a JOIN brand_seed b ON a.product_id = b.product_id
WHERE a.brand IS NOT NULL AND lower(trim(a.brand)) <> lower(trim(b.brand))"""

LATE_ARRIVAL_PROFILE = f"""
WITH l AS (SELECT part_created, part_created - {_date('date')} AS lag FROM sales_feed)
SELECT part_created,
       CASE WHEN lag IS NULL THEN 'unparsed' WHEN lag < 0 THEN 'future' WHEN lag <= 1 THEN '0-1'
            WHEN lag <= 6 THEN '2-6' WHEN lag <= 30 THEN '7-30' WHEN lag <= 365 THEN '31-365'
            ELSE 'over 365' END AS bucket,
       COUNT(*) AS rows
FROM l GROUP BY ALL"""

REP_TENURE_ISLANDS = f"""
WITH {FINAL_LAYER},
s AS (SELECT sales_representative_id, sales_rep_start_date AS st, sales_representative_team AS team,
             CASE WHEN sales_rep_end_date IS NULL THEN DATE '9999-12-31'
                  ELSE greatest(sales_rep_end_date, sales_rep_start_date) END AS en
      FROM final_reps),
m AS (SELECT *, max(en) OVER (PARTITION BY sales_representative_id ORDER BY st, en
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM s),
g AS (SELECT *, SUM(CASE WHEN pe IS NULL OR st > pe + 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sales_representative_id ORDER BY st, en ROWS UNBOUNDED PRECEDING) AS isl FROM m)
SELECT sales_representative_id, min(st) AS tenure_start,
       CASE WHEN max(en) = DATE '9999-12-31' THEN NULL ELSE max(en) END AS tenure_end,
       COUNT(*) AS stints, COUNT(DISTINCT team) AS teams
FROM g GROUP BY sales_representative_id, isl"""

TRUE_STINT_OVERLAPS = f"""
WITH {FINAL_LAYER},
s AS (SELECT * FROM final_reps WHERE sales_rep_end_date IS NULL OR sales_rep_end_date >= sales_rep_start_date)
SELECT a.sales_representative_id, a.sales_rep_start_date AS first_start, b.sales_rep_start_date AS second_start,
       b.sales_rep_start_date AS overlap_start,
       CASE WHEN a.sales_rep_end_date IS NULL THEN b.sales_rep_end_date
            WHEN b.sales_rep_end_date IS NULL THEN a.sales_rep_end_date
            ELSE least(a.sales_rep_end_date, b.sales_rep_end_date) END AS overlap_end
FROM s a JOIN s b ON a.sales_representative_id = b.sales_representative_id
 AND a.sales_rep_start_date < b.sales_rep_start_date
 AND (a.sales_rep_end_date IS NULL OR b.sales_rep_start_date <= a.sales_rep_end_date)"""

REVENUE_DECIMAL_TOTALS = f"""
WITH {FINAL_LAYER}
SELECT product_id, sales_year,
       CAST(SUM(TRY_CAST(CAST(delivered_revenue AS VARCHAR) AS DECIMAL(38, 2)))
              FILTER (WHERE NOT isnan(delivered_revenue) AND NOT isinf(delivered_revenue)) AS DECIMAL(38, 2))
         AS total_revenue,
       COUNT(*) FILTER (WHERE NOT isnan(delivered_revenue) AND NOT isinf(delivered_revenue)) AS sales,
       COUNT(*) FILTER (WHERE isnan(delivered_revenue)) AS nan_sales
FROM final_sales GROUP BY ALL"""

REJECTED_ROWS_QUARANTINE = f"""
WITH {FINAL_LAYER}
SELECT 'sales' AS feed, sales_transaction_id AS record_id, part_created,
       concat_ws(',', CASE WHEN sales_transaction_id IS NULL THEN 'sales_transaction_id' END,
                 CASE WHEN sales_transaction_date IS NULL THEN 'sales_transaction_date' END,
                 CASE WHEN revenue_per_sales IS NULL THEN 'revenue_per_sales' END) AS reason
FROM s_staged WHERE sales_transaction_id IS NULL OR sales_transaction_date IS NULL OR revenue_per_sales IS NULL
UNION ALL
SELECT 'ads', advertisement_id, part_created,
       concat_ws(',', CASE WHEN advertisement_id IS NULL THEN 'advertisement_id' END,
                 CASE WHEN advertisement_timestamp IS NULL THEN 'advertisement_timestamp' END,
                 CASE WHEN advertisment_impression IS NULL THEN 'advertisment_impression' END,
                 CASE WHEN user_clicks_on_ad IS NULL THEN 'user_clicks_on_ad' END)
FROM a_staged WHERE advertisement_id IS NULL OR advertisement_timestamp IS NULL
   OR advertisment_impression IS NULL OR user_clicks_on_ad IS NULL
UNION ALL
SELECT 'reps', sales_representative_id, part_created, 'sales_rep_start_date'
FROM r_staged WHERE sales_rep_start_date IS NULL"""

BRAND_SEED_LOAD = "SELECT product_id, brand FROM brand_seed"

FINAL_SALES_COLUMNS = f"""
WITH {FINAL_LAYER}
SELECT sales_transaction_id, product_id, sales_representative_id, sales_transaction_date, sales_year, sales_month,
       revenue_per_sales, part_created
FROM final_sales"""

_PRODUCT_DAYS = """
pd AS (
  SELECT COALESCE(ds.product_id, da.product_id) AS product_id, COALESCE(ds.day, da.day) AS day,
         COALESCE(ds.revenue, 0.0) AS revenue, COALESCE(da.impressions, 0) AS impressions
  FROM (SELECT product_id, sales_transaction_date AS day, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue
        FROM final_sales WHERE product_id IS NOT NULL GROUP BY ALL) ds
  FULL OUTER JOIN (SELECT product_id, CAST(advertisement_timestamp AS DATE) AS day,
                          SUM(advertisment_impression) AS impressions
                   FROM final_dsp WHERE product_id IS NOT NULL GROUP BY ALL) da
    ON ds.product_id = da.product_id AND ds.day = da.day
)"""

AD_IMPACT_REGRESSION = f"""
WITH {FINAL_LAYER}, {_PRODUCT_DAYS},
r AS (SELECT product_id, CAST(impressions AS DOUBLE) AS x, revenue AS y FROM pd
      WHERE impressions > 0 AND NOT isnan(revenue)),
m AS (SELECT product_id, COUNT(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             var_pop(y) AS vy, var_pop(x) AS vx, regr_r2(y, x) AS r2, avg(y) AS my
      FROM r GROUP BY product_id HAVING COUNT(*) >= 30)
SELECT product_id, days, CASE WHEN vx > 0 THEN intercept ELSE my END AS intercept,
       CASE WHEN vx > 0 THEN slope END AS slope,
       CASE WHEN vy > 0 THEN COALESCE(r2, 0.0) END AS r2
FROM m"""

REVENUE_TREND_FORECAST = f"""
WITH {FINAL_LAYER},
mon AS (SELECT product_id, sales_year, sales_month, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue
        FROM final_sales WHERE product_id IS NOT NULL AND sales_year BETWEEN 2021 AND 2024 GROUP BY ALL),
prod AS (SELECT product_id FROM mon GROUP BY product_id
         HAVING COUNT(*) >= 12 AND COUNT(*) FILTER (WHERE isnan(revenue)) = 0),
grid AS (SELECT p.product_id, i.idx, COALESCE(m.revenue, 0.0) AS y
         FROM prod p CROSS JOIN range(48) AS i(idx)
         LEFT JOIN mon m ON m.product_id = p.product_id
          AND (m.sales_year - 2021) * 12 + m.sales_month - 1 = i.idx),
fit AS (SELECT product_id, regr_slope(y, idx) AS b, regr_intercept(y, idx) AS a FROM grid GROUP BY product_id)
SELECT product_id, CAST(2025 AS BIGINT) AS forecast_year, CAST(h.m AS BIGINT) AS forecast_month,
       a + b * (47 + h.m) AS forecast_revenue, b AS slope
FROM fit CROSS JOIN (VALUES (1), (2), (3)) AS h(m)"""

DAILY_REVENUE_ANOMALIES = f"""
WITH {FINAL_LAYER},
d AS (SELECT product_id, sales_transaction_date AS day, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue
      FROM final_sales WHERE product_id IS NOT NULL AND NOT isnan(revenue_per_sales) GROUP BY ALL),
f AS (SELECT product_id, min(day) AS first_day FROM d GROUP BY product_id),
b AS (SELECT d.product_id, d.day, d.revenue,
             COALESCE((SELECT SUM(p.revenue) FROM d p WHERE p.product_id = d.product_id
                        AND p.day BETWEEN d.day - 28 AND d.day - 1), 0.0) / 28 AS mean,
             COALESCE((SELECT SUM(p.revenue * p.revenue) FROM d p WHERE p.product_id = d.product_id
                        AND p.day BETWEEN d.day - 28 AND d.day - 1), 0.0) / 28 AS msq
      FROM d JOIN f ON d.product_id = f.product_id WHERE d.day - f.first_day >= 28),
s AS (SELECT product_id, day, revenue, mean AS baseline_mean, sqrt(greatest(msq - mean * mean, 0.0)) AS baseline_std
      FROM b)
SELECT *, (revenue - baseline_mean) / baseline_std AS z FROM s
WHERE baseline_std > 0 AND abs((revenue - baseline_mean) / baseline_std) > 3"""

DUPLICATE_DELIVERY_REPORT = """
WITH feeds AS (
  SELECT 'sales_feed' AS table_name, part_created, transaction_id AS k1, '' AS k2,
         md5(concat_ws('|', coalesce(transaction_id, '~'), coalesce(product_id, '~'), coalesce(rep_id, '~'),
                       coalesce(date, '~'), coalesce(CAST(revenue AS VARCHAR), '~'))) AS h,
         transaction_id IS NOT NULL AS has_key
  FROM sales_feed
  UNION ALL
  SELECT 'dsp_feed', part_created, ad_id, '',
         md5(concat_ws('|', coalesce(ad_id, '~'), coalesce(brand, '~'), coalesce(product_id, '~'),
                       coalesce(timestamp, '~'), coalesce(CAST(impressions AS VARCHAR), '~'),
                       coalesce(CAST(clicks AS VARCHAR), '~'))),
         ad_id IS NOT NULL
  FROM dsp_feed
  UNION ALL
  SELECT 'crm_feed', part_created, rep_id, start_date,
         md5(concat_ws('|', coalesce(rep_id, '~'), coalesce(rep_name, '~'), coalesce(team, '~'),
                       coalesce(region, '~'), coalesce(start_date, '~'), coalesce(end_date, '~'))),
         rep_id IS NOT NULL AND start_date IS NOT NULL
  FROM crm_feed
),
rows AS (SELECT table_name, part_created, COUNT(*) AS rows, COUNT(DISTINCT h) AS distinct_rows
         FROM feeds GROUP BY ALL),
kd AS (SELECT DISTINCT table_name, part_created, k1, k2, h FROM feeds WHERE has_key),
per AS (SELECT table_name, part_created, k1, k2, COUNT(*) AS versions FROM kd GROUP BY ALL),
firsts AS (SELECT table_name, k1, k2, min(part_created) AS first_day FROM per GROUP BY ALL),
ks AS (SELECT p.table_name, p.part_created, COUNT(*) FILTER (WHERE versions >= 2) AS repeated_keys,
              COUNT(*) FILTER (WHERE p.part_created > f.first_day) AS redelivered_keys
       FROM per p JOIN firsts f ON p.table_name = f.table_name AND p.k1 = f.k1 AND p.k2 = f.k2 GROUP BY ALL)
SELECT r.table_name, r.part_created, r.rows, r.rows - r.distinct_rows AS exact_repeats,
       COALESCE(ks.repeated_keys, 0) AS repeated_keys, COALESCE(ks.redelivered_keys, 0) AS redelivered_keys
FROM rows r LEFT JOIN ks ON r.table_name = ks.table_name AND r.part_created = ks.part_created"""

FINAL_DSP_COLUMNS = f"""
WITH {FINAL_LAYER}
SELECT advertisement_id, brand, product_id, advertisement_timestamp, advertisment_impression, user_clicks_on_ad,
       click_through_rate, part_created
FROM final_dsp"""

FINAL_REPS_COLUMNS = f"""
WITH {FINAL_LAYER}
SELECT * FROM final_reps"""

STAGING_SALES_COLUMNS = f"""
WITH {FINAL_LAYER}
SELECT sales_transaction_id, product_id, sales_representative_id, sales_transaction_date, revenue_per_sales,
       part_created
FROM s_staged"""

DAILY_FINAL_SALES_COLUMNS = f"""
WITH per_day AS (
  SELECT *, {_date('date')} AS d,
         CASE WHEN isnan(revenue) OR isinf(revenue) THEN CAST(revenue AS FLOAT) ELSE TRY_CAST(revenue AS FLOAT) END AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, part_created ORDER BY product_id DESC NULLS LAST,
          rep_id DESC NULLS LAST, date DESC NULLS LAST, revenue DESC NULLS LAST) AS rn FROM sales_feed) WHERE rn = 1
),
valid AS (SELECT * FROM per_day WHERE transaction_id IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY part_created DESC) AS rn2 FROM valid)
SELECT transaction_id AS sales_transaction_id, product_id, rep_id AS sales_representative_id,
       d AS sales_transaction_date, CAST(year(d) AS BIGINT) AS sales_year, CAST(month(d) AS BIGINT) AS sales_month,
       r AS revenue_per_sales, part_created
FROM latest WHERE rn2 = 1"""

AD_EFFICIENCY_BY_PRODUCT_YEAR = f"""
WITH {FINAL_LAYER},
r AS (SELECT product_id, sales_year AS y, SUM(CAST(revenue_per_sales AS DOUBLE)) AS revenue, COUNT(*) AS sales
      FROM final_sales WHERE product_id IS NOT NULL GROUP BY ALL),
e AS (SELECT product_id, CAST(year(advertisement_timestamp) AS BIGINT) AS y,
             CAST(SUM(advertisment_impression) AS BIGINT) AS impressions, CAST(SUM(user_clicks_on_ad) AS BIGINT) AS clicks
      FROM final_dsp WHERE product_id IS NOT NULL GROUP BY ALL),
j AS (SELECT COALESCE(r.product_id, e.product_id) AS product_id, COALESCE(r.y, e.y) AS sales_year,
             COALESCE(r.revenue, 0.0) AS revenue, COALESCE(r.sales, 0) AS sales,
             COALESCE(e.impressions, 0) AS impressions, COALESCE(e.clicks, 0) AS clicks
      FROM r FULL OUTER JOIN e ON r.product_id = e.product_id AND r.y = e.y)
SELECT product_id, sales_year, revenue, sales, impressions, clicks,
       CASE WHEN impressions > 0 THEN revenue * 1000 / impressions END AS revenue_per_mille,
       COALESCE(CAST(clicks AS DOUBLE) / NULLIF(impressions, 0), 0.0) AS click_through_rate
FROM j"""

TEAM_REVENUE_YOY = f"""
WITH {FINAL_LAYER}, {_IN_FORCE},
y AS (SELECT i.sales_representative_team, CAST(year(s.sales_transaction_date) AS BIGINT) AS sales_year,
             SUM(CAST(s.revenue_per_sales AS DOUBLE)) AS t
      FROM final_sales s LEFT JOIN in_force i ON s.sales_transaction_id = i.f_id GROUP BY ALL),
p AS (SELECT *, lag(t) OVER (PARTITION BY sales_representative_team ORDER BY sales_year) AS pv FROM y)
SELECT sales_representative_team, sales_year, t AS total_revenue, pv AS prev_year_revenue,
       {_growth('t', 'pv')} AS yoy_growth_percentage
FROM p"""

SALES_REVISION_HISTORY = f"""
WITH sd AS (
  SELECT transaction_id AS sales_transaction_id, product_id, rep_id AS sales_representative_id,
         {_date('date')} AS sales_transaction_date,
         CASE WHEN isnan(revenue) OR isinf(revenue) THEN CAST(revenue AS FLOAT) ELSE TRY_CAST(revenue AS FLOAT) END
           AS revenue_per_sales,
         part_created
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, part_created ORDER BY product_id DESC NULLS LAST,
          rep_id DESC NULLS LAST, date DESC NULLS LAST, revenue DESC NULLS LAST) AS rn FROM sales_feed) WHERE rn = 1
)
SELECT sales_transaction_id, COUNT(*) AS versions, min(part_created) AS first_load, max(part_created) AS last_load,
       arg_min_null(revenue_per_sales, part_created) AS first_revenue,
       arg_max_null(revenue_per_sales, part_created) AS last_revenue,
       concat_ws(',',
         CASE WHEN COUNT(DISTINCT COALESCE(product_id, '~null~')) > 1 THEN 'product_id' END,
         CASE WHEN COUNT(DISTINCT COALESCE(sales_representative_id, '~null~')) > 1 THEN 'sales_representative_id' END,
         CASE WHEN COUNT(DISTINCT COALESCE(CAST(sales_transaction_date AS VARCHAR), '~null~')) > 1
              THEN 'sales_transaction_date' END,
         CASE WHEN COUNT(DISTINCT COALESCE(CAST(revenue_per_sales AS VARCHAR), '~null~')) > 1
              THEN 'revenue_per_sales' END) AS changed_fields
FROM sd WHERE sales_transaction_id IS NOT NULL GROUP BY sales_transaction_id HAVING COUNT(*) >= 2"""

LAYER_RECONCILIATION = f"""
WITH {FINAL_LAYER}
SELECT 'sales' AS feed, 'raw' AS layer, COUNT(*) AS row_count, COUNT(DISTINCT transaction_id) AS distinct_keys
FROM sales_feed
UNION ALL SELECT 'sales', 'staging', COUNT(*), COUNT(DISTINCT sales_transaction_id) FROM s_staged
UNION ALL SELECT 'sales', 'final', COUNT(*), COUNT(DISTINCT sales_transaction_id) FROM final_sales
UNION ALL SELECT 'ads', 'raw', COUNT(*), COUNT(DISTINCT ad_id) FROM dsp_feed
UNION ALL SELECT 'ads', 'staging', COUNT(*), COUNT(DISTINCT advertisement_id) FROM a_staged
UNION ALL SELECT 'ads', 'final', COUNT(*), COUNT(DISTINCT advertisement_id) FROM final_dsp
UNION ALL SELECT 'reps', 'raw', COUNT(*),
  COUNT(DISTINCT (rep_id, start_date)) FILTER (WHERE rep_id IS NOT NULL AND start_date IS NOT NULL) FROM crm_feed
UNION ALL SELECT 'reps', 'staging', COUNT(*),
  COUNT(DISTINCT (sales_representative_id, sales_rep_start_date))
    FILTER (WHERE sales_representative_id IS NOT NULL AND sales_rep_start_date IS NOT NULL) FROM r_staged
UNION ALL SELECT 'reps', 'final', COUNT(*),
  COUNT(DISTINCT (sales_representative_id, sales_rep_start_date))
    FILTER (WHERE sales_representative_id IS NOT NULL) FROM final_reps"""

INCREMENTAL_VS_REBUILD_DIFF = f"""
WITH {FINAL_LAYER},
per_day AS (
  SELECT *, {_date('date')} AS d,
         CASE WHEN isnan(revenue) OR isinf(revenue) THEN CAST(revenue AS FLOAT) ELSE TRY_CAST(revenue AS FLOAT) END AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, part_created ORDER BY product_id DESC NULLS LAST,
          rep_id DESC NULLS LAST, date DESC NULLS LAST, revenue DESC NULLS LAST) AS rn FROM sales_feed) WHERE rn = 1
),
inc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY part_created DESC) AS rn2
                       FROM per_day WHERE transaction_id IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL)
        WHERE rn2 = 1)
SELECT COALESCE(i.transaction_id, f.sales_transaction_id) AS sales_transaction_id,
       i.transaction_id IS NOT NULL AS in_incremental, f.sales_transaction_id IS NOT NULL AS in_rebuild,
       i.d AS incremental_date, f.sales_transaction_date AS rebuild_date,
       i.r AS incremental_revenue, f.revenue_per_sales AS rebuild_revenue
FROM inc i FULL OUTER JOIN final_sales f ON i.transaction_id = f.sales_transaction_id
WHERE i.transaction_id IS NULL OR f.sales_transaction_id IS NULL
   OR i.product_id IS DISTINCT FROM f.product_id OR i.rep_id IS DISTINCT FROM f.sales_representative_id
   OR i.d IS DISTINCT FROM f.sales_transaction_date OR i.r IS DISTINCT FROM f.revenue_per_sales"""

BRAND_HALO_SALES = f"""
WITH {FINAL_LAYER},
s AS (SELECT f.*, lower(trim(b.brand)) AS sale_brand FROM final_sales f JOIN brand_seed b ON f.product_id = b.product_id),
near AS (SELECT s.sales_transaction_id, bool_or(a.product_id IS NOT DISTINCT FROM s.product_id) AS own
         FROM s JOIN final_dsp a ON (a.product_id = s.product_id OR trim(a.brand) = s.sale_brand)
           AND a.advertisement_timestamp <= CAST(s.sales_transaction_date AS TIMESTAMP)
           AND CAST(s.sales_transaction_date AS TIMESTAMP) <= a.advertisement_timestamp + INTERVAL 7 DAY
         GROUP BY ALL)
SELECT s.sale_brand AS brand, s.sales_year, CASE WHEN n.own THEN 'product' WHEN NOT n.own THEN 'brand' ELSE 'none' END AS ad_support,
       COUNT(*) AS sales,
       SUM(CASE WHEN isnan(revenue_per_sales) OR isinf(revenue_per_sales) THEN 0 ELSE CAST(revenue_per_sales AS DOUBLE) END) AS revenue
FROM s LEFT JOIN near n USING (sales_transaction_id) GROUP BY ALL"""

REVENUE_RESTATEMENTS_BY_RUN = f"""
WITH winners AS (
  SELECT transaction_id AS id, part_created AS run_day, {_date('date')} AS d,
         CASE WHEN isnan(revenue) OR isinf(revenue) THEN CAST(revenue AS FLOAT) ELSE TRY_CAST(revenue AS FLOAT) END AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, part_created ORDER BY product_id DESC NULLS LAST,
          rep_id DESC NULLS LAST, date DESC NULLS LAST, revenue DESC NULLS LAST) AS rn FROM sales_feed) WHERE rn = 1
),
held AS (
  SELECT id, run_day, date_trunc('month', d) AS m, CASE WHEN isnan(r) OR isinf(r) THEN 0 ELSE CAST(r AS DOUBLE) END AS r,
         lead(run_day) OVER (PARTITION BY id ORDER BY run_day) AS until
  FROM winners WHERE id IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL
),
closing AS (
  SELECT runs.run_day, m, SUM(r) AS revenue
  FROM (SELECT DISTINCT run_day FROM held) runs JOIN held ON held.run_day <= runs.run_day AND (until IS NULL OR until > runs.run_day)
  GROUP BY ALL
),
moved AS (
  SELECT n.run_day, n.m, o.id IS NULL AS fresh, n.r AS after, CASE WHEN o.m = n.m THEN o.r END AS before
  FROM held n LEFT JOIN held o ON o.id = n.id AND o.until = n.run_day
  UNION ALL
  SELECT n.run_day, o.m, false, NULL, o.r FROM held n JOIN held o ON o.id = n.id AND o.until = n.run_day WHERE o.m <> n.m
)
SELECT run_day, CAST(year(m) AS BIGINT) AS sales_year, CAST(month(m) AS BIGINT) AS sales_month,
       COUNT(*) FILTER (fresh) AS new_sales, COALESCE(SUM(after) FILTER (fresh), 0) AS new_revenue,
       COUNT(*) FILTER (NOT fresh) AS corrected_sales, COALESCE(SUM(before), 0) AS revenue_before,
       COALESCE(SUM(after) FILTER (NOT fresh), 0) AS revenue_after, COALESCE(any_value(c.revenue), 0) AS closing_revenue
FROM moved LEFT JOIN closing c USING (run_day, m) GROUP BY run_day, m"""

REP_GROWTH_DRIVERS = f"""
WITH {FINAL_LAYER},
sold AS (
  SELECT coalesce('=' || sales_representative_id, '') AS rep, coalesce('=' || product_id, '') AS product, sales_year AS y, COUNT(*) AS n,
         SUM(CASE WHEN isnan(revenue_per_sales) OR isinf(revenue_per_sales) THEN 0 ELSE CAST(revenue_per_sales AS DOUBLE) END) AS r
  FROM final_sales GROUP BY ALL
),
years AS (SELECT rep, y, lag(y) OVER (PARTITION BY rep ORDER BY y) AS p FROM (SELECT DISTINCT rep, y FROM sold)),
now AS (SELECT rep, y, p, product, n, r FROM years JOIN sold USING (rep, y) WHERE p IS NOT NULL),
old AS (SELECT years.rep, years.y, p, product, n, r FROM years JOIN sold ON sold.rep = years.rep AND sold.y = p)
SELECT CASE WHEN rep <> '' THEN substr(rep, 2) END AS sales_representative_id, y AS sales_year, p AS previous_year,
       SUM(coalesce(now.r, 0) - coalesce(old.r, 0)) AS revenue_change,
       coalesce(SUM(now.r) FILTER (old.n IS NULL), 0) AS gained_products,
       coalesce(-SUM(old.r) FILTER (now.n IS NULL), 0) AS lost_products,
       coalesce(SUM((now.n - old.n) * old.r / old.n), 0) AS volume_effect,
       coalesce(SUM(now.n * (now.r / now.n - old.r / old.n)), 0) AS value_effect
FROM now FULL JOIN old USING (rep, y, p, product) GROUP BY rep, y, p"""

FORECAST_INPUTS_AS_KNOWN = f"""
WITH loads AS (SELECT part_created AS k FROM sales_feed UNION SELECT part_created FROM dsp_feed),
s AS (
  SELECT transaction_id AS id, product_id, part_created AS since, {_date('date')} AS d,
         CASE WHEN isnan(revenue) OR isinf(revenue) THEN CAST(revenue AS FLOAT) ELSE TRY_CAST(revenue AS FLOAT) END AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, part_created ORDER BY product_id DESC NULLS LAST,
          rep_id DESC NULLS LAST, date DESC NULLS LAST, revenue DESC NULLS LAST) AS rn FROM sales_feed) WHERE rn = 1
),
sales AS (SELECT *, CASE WHEN isnan(r) OR isinf(r) THEN 0 ELSE CAST(r AS DOUBLE) END AS revenue,
                 lead(since) OVER (PARTITION BY id ORDER BY since) AS until
          FROM s WHERE id IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL),
a AS (
  SELECT ad_id AS id, product_id, part_created AS since, CAST({_ad_time('timestamp')} AS DATE) AS d,
         TRY_CAST(impressions AS INTEGER) AS i, TRY_CAST(clicks AS INTEGER) AS c
  FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, part_created ORDER BY brand DESC NULLS LAST, product_id DESC NULLS LAST,
          timestamp DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST) AS rn FROM dsp_feed) WHERE rn = 1
),
ads AS (SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since) AS until
        FROM a WHERE id IS NOT NULL AND d IS NOT NULL AND i IS NOT NULL AND c IS NOT NULL),
known AS (
  SELECT k, product_id, d, revenue, 1 AS n, 0 AS i, 0 AS c FROM loads JOIN sales
    ON since <= k AND (until IS NULL OR until > k) AND k - d BETWEEN 1 AND 28
  UNION ALL
  SELECT k, product_id, d, 0, 0, i, c FROM loads JOIN ads ON since <= k AND (until IS NULL OR until > k) AND k - d BETWEEN 1 AND 28
),
later AS (SELECT k, product_id, SUM(revenue) AS revenue FROM loads JOIN sales ON until IS NULL AND d - k BETWEEN 0 AND 6 GROUP BY ALL)
SELECT k AS load_day, product_id, coalesce(SUM(known.revenue) FILTER (k - d <= 7), 0) AS revenue_7d,
       SUM(known.revenue) AS revenue_28d, SUM(n) AS sales_28d, coalesce(SUM(i) FILTER (k - d <= 7), 0) AS impressions_7d,
       SUM(i) AS impressions_28d, SUM(c) AS clicks_28d,
       CASE WHEN (SELECT max(k) FROM loads) > k + 6 THEN coalesce(any_value(later.revenue), 0) END AS following_revenue_7d
FROM known LEFT JOIN later USING (k, product_id) WHERE product_id IS NOT NULL GROUP BY k, product_id"""
