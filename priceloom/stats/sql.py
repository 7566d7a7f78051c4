"""DuckDB SQL equivalents of the statistical queries, where DuckDB supports the required functions."""

_VALID_CTE = """
valid AS (SELECT *, CAST(price AS DOUBLE) AS x FROM price_snapshots WHERE currency = 'USD' AND price > 0)"""

PRICE_EDA_SUMMARY_SQL = f"""
WITH {_VALID_CTE}
SELECT count(*) AS n_obs, count(DISTINCT product_id) AS n_products, count(DISTINCT source_id) AS n_sources,
       count(DISTINCT category) AS n_categories, (SELECT count(*) FROM valid) AS n_valid,
       (SELECT median(x) FROM valid) AS valid_price_median, (SELECT avg(x) FROM valid) AS valid_price_mean,
       avg(CAST(price IS NULL AS INT)) AS null_price_rate,
       (SELECT CAST(captured_at AS DATE) FROM price_snapshots GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           AS busiest_day
FROM price_snapshots
"""

PRICE_CHART_FACTS_SQL = f"""
WITH {_VALID_CTE}
SELECT 'box' AS panel, category AS label, unnest(['min', 'q1', 'median', 'q3', 'max']) AS stat,
       unnest(quantile_cont(x, [0, 0.25, 0.5, 0.75, 1])) AS value
FROM valid GROUP BY category
UNION ALL
SELECT 'histogram', CAST(CAST(floor(4 * log10(x)) AS INT) AS VARCHAR), 'count', count(*) FROM valid GROUP BY 2
UNION ALL SELECT 'daily', strftime(captured_at, '%Y-%m-%d'), 'median', median(x) FROM valid GROUP BY 2
UNION ALL SELECT 'source', CAST(source_id AS VARCHAR), 'count', count(*) FROM price_snapshots GROUP BY 2
UNION ALL SELECT 'category', category, 'count', count(*) FROM price_snapshots GROUP BY 2
"""

PRICE_NORMALITY_REPORT_SQL = f"""
WITH {_VALID_CTE},
scaled AS (SELECT unnest(['raw', 'log']) AS price_scale, unnest([x, ln(x)]) AS v FROM valid),
shapes AS (
    SELECT price_scale, CAST(count(*) AS DOUBLE) AS m, avg(d ^ 3) / avg(d ^ 2) ^ 1.5 AS skewness,
           avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 AS excess_kurtosis
    FROM (SELECT *, v - avg(v) OVER (PARTITION BY price_scale) AS d FROM scaled)
    GROUP BY price_scale HAVING count(*) >= 20 AND min(v) < max(v)
),
tests AS (
    SELECT *,
           3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS beta,
           sqrt(2 * (beta - 1)) - 1 AS w2,
           asinh(skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z1,
           (excess_kurtosis + 3 - 3 * (m - 1) / (m + 1))
               / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 1) ^ 2 * (m + 3) * (m + 5))) AS standard,
           6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9)) * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS b,
           6 + 8 / b * (2 / b + sqrt(1 + 4 / b ^ 2)) AS a,
           (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + standard * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2,
           z1 ^ 2 + z2 ^ 2 AS k2,
           CASE WHEN exp(-k2 / 2) < 1e-300 THEN 0 ELSE exp(-k2 / 2) END AS p_value
    FROM shapes
)
SELECT price_scale, (SELECT count(*) FROM valid) AS n, skewness, excess_kurtosis, k2, p_value,
       EXISTS (SELECT 1 FROM tests l JOIN tests r ON l.price_scale = 'log' AND r.price_scale = 'raw'
               WHERE abs(l.skewness) < 0.2 * abs(r.skewness) AND l.p_value >= r.p_value) AS log_is_more_normal
FROM (SELECT unnest(['raw', 'log']) AS price_scale) LEFT JOIN tests USING (price_scale)
"""

PRICE_PARSE_ERROR_TRIAGE_SQL = """
WITH peers AS (
    SELECT *, median(CAST(price AS DECIMAL(13, 3))) FILTER (price > 0) OVER (PARTITION BY category, currency) AS middle
    FROM price_snapshots
)
SELECT snapshot_id,
       CASE WHEN price IS NULL OR price <= 0 THEN 'impossible'
            WHEN price = floor(price) AND price > 10 * middle THEN 'missing_decimal' ELSE 'kept' END AS verdict,
       CAST(middle AS DOUBLE) AS group_median,
       CASE WHEN verdict = 'missing_decimal' THEN CAST(price * 0.01 AS DECIMAL(12, 2)) END AS suggested_price
FROM peers
"""

DISCOUNT_SALES_CONFOUNDING_SQL = """
WITH placed AS (
    SELECT discount_pct AS x, units_sold AS y,
           unnest(['all', 'category', 'currency', 'source_id', 'in_stock']) AS stratifier,
           unnest(['all', category, currency, CAST(source_id AS VARCHAR), CAST(in_stock AS VARCHAR)]) AS stratum
    FROM price_snapshots WHERE isfinite(discount_pct) AND units_sold IS NOT NULL
),
strata AS (
    SELECT stratifier, stratum, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM placed GROUP BY stratifier, stratum
),
pooled AS (SELECT stratifier, sum(n * r) / sum(n) AS within_r FROM strata WHERE r IS NOT NULL GROUP BY stratifier)
SELECT *, stratifier IS NOT DISTINCT FROM (
    SELECT stratifier FROM pooled WHERE stratifier <> 'all' ORDER BY abs(within_r), stratifier LIMIT 1) AS is_confounder
FROM strata LEFT JOIN pooled USING (stratifier)
"""
