"""DuckDB reference SQL for the pricing queries."""

from priceloom.functions.sql import rounded_mean, rounded_ratio

CATEGORY_ROOTS_CTE = """
roots AS (
    SELECT category_id, category_id AS root_id, name AS root_name FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, r.root_id, r.root_name FROM categories c JOIN roots r ON c.parent_id = r.category_id
)"""

_CONVERTED_CTE = """
converted AS (
    SELECT s.*, CAST(date_trunc('month', captured_at) AS DATE) AS month,
           CAST(price AS DECIMAL(24, 2)) * rate_to_usd AS usd
    FROM price_snapshots s
    ASOF LEFT JOIN exchange_rates r ON s.currency = r.currency AND CAST(s.captured_at AS DATE) >= r.rate_date
)"""

_REPORT_MONTH_CTE = """
report_month AS (
    SELECT s.*, o.tier FROM price_snapshots s JOIN scrape_sources o USING (source_id)
    WHERE o.currency = 'USD' AND strftime(captured_at, '%Y-%m') = '2025-06'
)"""

_PRODUCT_SOURCE_WINDOW = (
    "PARTITION BY product_id, source_id ORDER BY captured_at, snapshot_id"
)

MONTHLY_PRICING_REPORT_SQL = f"""
WITH RECURSIVE {CATEGORY_ROOTS_CTE}, {_CONVERTED_CTE},
months AS (
    SELECT month, root_name, count(DISTINCT product_id) AS distinct_products, count(*) AS snapshot_count,
           CAST((quantile_disc(usd, 0.5) - quantile_disc(-usd, 0.5)) * 0.5 AS DECIMAL(18, 2)) AS median_price_usd,
           {rounded_ratio("count_if(s.in_stock)", "count(*)", 5, 4)} AS in_stock_share
    FROM converted s JOIN products USING (product_id) JOIN roots USING (category_id)
    GROUP BY month, root_name
)
SELECT month, root_name, distinct_products, snapshot_count, median_price_usd,
       {rounded_ratio("(median_price_usd - previous) * 100", "previous", 18, 2)} AS mom_median_change_pct,
       in_stock_share
FROM (SELECT *, lag(median_price_usd) OVER (PARTITION BY root_name ORDER BY month) AS previous FROM months)
"""

CATEGORY_TIER_PRICE_SPREAD_SQL = f"""
WITH RECURSIVE {CATEGORY_ROOTS_CTE}, {_REPORT_MONTH_CTE}
SELECT root_name AS root_category, tier, count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT source_id) AS distinct_sources, count(*) AS snapshot_count, min(s.price) AS min_price,
       {rounded_mean("s.price", 12, 2)} AS avg_price, max(s.price) AS max_price
FROM report_month s JOIN products USING (product_id) JOIN roots USING (category_id)
GROUP BY root_name, tier
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH RECURSIVE {_REPORT_MONTH_CTE},
members AS (
    SELECT category_id, category_id AS group_id, name FROM categories WHERE level = 2
    UNION ALL
    SELECT c.category_id, m.group_id, m.name FROM categories c JOIN members m ON c.parent_id = m.category_id
    WHERE c.level <> 2
),
peaks AS (SELECT product_id, max(price) AS max_price FROM report_month WHERE price IS NOT NULL GROUP BY 1)
SELECT group_id AS category_id, name AS category_name,
       CAST(row_number() OVER (PARTITION BY group_id ORDER BY max_price DESC, product_id) AS INT) AS rank,
       product_id, title AS product_name, max_price
FROM peaks JOIN products USING (product_id) JOIN members USING (category_id)
QUALIFY rank <= 3
"""

USD_REVENUE_BY_MONTH_AND_TIER_SQL = f"""
WITH {_CONVERTED_CTE}
SELECT month, tier, count(*) AS snapshot_count, count(*) - count(usd) AS unconverted_count,
       CAST(sum(usd) AS DECIMAL(38, 2)) AS usd_revenue
FROM converted LEFT JOIN scrape_sources USING (source_id)
GROUP BY month, tier
"""

WEEKLY_TIER_TREND_SQL = f"""
SELECT CAST(date_trunc('week', captured_at) AS DATE) AS week_start, tier, count(*) AS snapshot_count,
       count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT (product_id, source_id)) AS distinct_product_source_pairs,
       {rounded_mean("CASE WHEN s.currency = 'USD' THEN price END", 12, 2)} AS avg_price_usd
FROM price_snapshots s JOIN scrape_sources USING (source_id)
GROUP BY week_start, tier
"""

LATEST_SNAPSHOT_BY_TIER_AND_CURRENCY_SQL = f"""
WITH latest AS (SELECT * FROM price_snapshots QUALIFY lead(snapshot_id) OVER ({_PRODUCT_SOURCE_WINDOW}) IS NULL)
SELECT tier, o.currency, count(*) AS pair_count, {rounded_mean("price", 12, 2)} AS avg_latest_price,
       {rounded_ratio("count_if(in_stock)", "count(*)", 5, 4)} AS in_stock_share
FROM latest JOIN scrape_sources o USING (source_id)
GROUP BY tier, o.currency
"""

LAST_KNOWN_PRICES_SQL = """
SELECT product_id, source_id, captured_at, price, currency FROM price_snapshots WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
"""

CATEGORY_REGION_PRICE_CUBE_SQL = """
SELECT CAST(grouping(category, region, tier) AS INT) AS total_level, category, region, tier,
       count(*) AS snapshot_count, count(*) FILTER (in_stock) AS in_stock_count, sum(price) AS price_sum,
       avg(price) AS avg_price, avg(price) FILTER (in_stock) AS in_stock_avg_price
FROM price_snapshots LEFT JOIN scrape_sources USING (source_id)
GROUP BY CUBE (category, region, tier)
HAVING count(*) > 0
"""

PRICE_DROP_DETECTION_SQL = f"""
SELECT snapshot_id, product_id, source_id, captured_at, prev_price, price,
       {rounded_ratio("(prev_price - price) * 100", "prev_price", 18, 2)} AS drop_pct
FROM (SELECT *, lag(price) OVER ({_PRODUCT_SOURCE_WINDOW}) AS prev_price FROM price_snapshots WHERE price IS NOT NULL)
WHERE prev_price > 0 AND price < prev_price * 0.3
"""

LARGEST_PRICE_JUMP_SQL = """
WITH steps AS (
    SELECT product_id, captured_at AS jump_ts,
           price - lag(price) OVER (PARTITION BY product_id ORDER BY captured_at, snapshot_id) AS jump_amount
    FROM price_snapshots WHERE currency = 'USD' AND price IS NOT NULL
)
SELECT * FROM steps WHERE jump_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY jump_amount DESC, jump_ts) = 1
"""

OUT_OF_STOCK_STREAKS_SQL = f"""
WITH islands AS (
    SELECT *, row_number() OVER ({_PRODUCT_SOURCE_WINDOW}) - row_number() OVER (
        PARTITION BY product_id, source_id, in_stock ORDER BY captured_at, snapshot_id) AS island
    FROM price_snapshots
),
streaks AS (
    SELECT product_id, source_id, count(*) AS streak_snapshots, min(captured_at) AS streak_start,
           max(captured_at) AS streak_end
    FROM islands WHERE NOT in_stock GROUP BY product_id, source_id, island
)
SELECT CAST(row_number() OVER (
    ORDER BY streak_snapshots DESC, product_id, source_id, streak_start, streak_end) AS INT) AS rank, *
FROM streaks QUALIFY rank <= 25
"""

ROLLING_PRICE_VOLATILITY_SQL = """
WITH windows AS (
    SELECT product_id, source_id, avg(price) OVER recent AS mean, stddev_samp(price) OVER recent AS deviation
    FROM price_snapshots
    WINDOW recent AS (PARTITION BY product_id, source_id ORDER BY captured_at RANGE INTERVAL 30 DAYS PRECEDING)
)
SELECT product_id, source_id, count(*) AS snapshot_count, avg(mean) AS avg_rolling_mean,
       avg(deviation) AS avg_rolling_stddev, max(deviation) AS max_rolling_stddev
FROM windows GROUP BY product_id, source_id
"""

PRICE_SCALING_FEATURES_SQL = """
SELECT snapshot_id, category,
       CASE WHEN min(price) OVER peers < max(price) OVER peers
            THEN (price - avg(price) OVER peers) / stddev_pop(price) OVER peers END AS zscore,
       coalesce((price - min(price) OVER peers) / nullif(max(price) OVER peers - min(price) OVER peers, 0), 0)
           AS minmax,
       avg(price) OVER (PARTITION BY product_id ORDER BY captured_at, snapshot_id ROWS 29 PRECEDING) AS rolling_mean
FROM price_snapshots WHERE currency = 'USD' AND price > 0
WINDOW peers AS (PARTITION BY category)
"""

CHANGE_ONLY_PRICE_HISTORY_SQL = f"""
WITH kept AS (
    SELECT *, row_number() OVER series AS position, count(*) OVER (PARTITION BY product_id, source_id) AS length
    FROM price_snapshots WINDOW series AS ({_PRODUCT_SOURCE_WINDOW})
    QUALIFY position = 1 OR price IS DISTINCT FROM lag(price) OVER series
         OR currency <> lag(currency) OVER series OR in_stock <> lag(in_stock) OVER series
)
SELECT snapshot_id, product_id, source_id, captured_at, price, currency, in_stock,
       coalesce(lead(position) OVER ({_PRODUCT_SOURCE_WINDOW}), length + 1) - position AS snapshots_covered
FROM kept
"""

SNAPSHOT_REPLACE_LATEST_VERSION_SQL = """
SELECT product_id, source_id, captured_at, snapshot_id AS version, price, in_stock,
       count(*) OVER scrape AS versions_seen
FROM price_snapshots WINDOW scrape AS (PARTITION BY product_id, source_id, captured_at)
QUALIFY snapshot_id = max(snapshot_id) OVER scrape
"""

KEY_SKEW_REPORT_SQL = """
WITH keyed AS (
    SELECT 'product_id' AS key_name, product_id AS id, CAST(product_id AS VARCHAR) AS key_value, price
    FROM price_snapshots
    UNION ALL SELECT 'source_id', source_id, CAST(source_id AS VARCHAR), price FROM price_snapshots
    UNION ALL SELECT 'category', 0, category, price FROM price_snapshots
    UNION ALL SELECT 'month', 0, strftime(captured_at, '%Y-%m'), price FROM price_snapshots
),
counted AS (
    SELECT key_name, id, key_value, count(*) AS row_count, sum(price) AS price_sum, max(price) AS max_price
    FROM keyed GROUP BY ALL
)
SELECT key_name,
       CAST(row_number() OVER (PARTITION BY key_name ORDER BY row_count DESC, id, key_value) AS INT) AS rank,
       key_value, row_count, row_count / sum(row_count) OVER peers AS row_share, price_sum, max_price,
       count(*) OVER peers AS distinct_values, row_count / avg(row_count) OVER peers AS skew_ratio,
       count(*) OVER peers >= 20 * (SELECT count(*) FROM counted WHERE key_name = 'month') AS too_many_partitions
FROM counted WINDOW peers AS (PARTITION BY key_name)
QUALIFY rank <= 10
"""

DAILY_CATEGORY_MOVERS_SQL = f"""
WITH closes AS (
    SELECT *, CAST(captured_at AS DATE) AS day FROM price_snapshots WHERE price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, source_id, currency, day ORDER BY captured_at DESC, snapshot_id DESC) = 1
),
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id, source_id, currency ORDER BY day) AS prev_price FROM closes
),
moves AS (
    SELECT *, {rounded_ratio("(price - prev_price) * 100", "prev_price", 18, 2)} AS change_pct
    FROM steps WHERE price <> prev_price
)
SELECT day, category, CAST(row_number() OVER furthest AS INTEGER) AS rank, product_id, source_id, currency,
       prev_price, price, change_pct
FROM moves
WINDOW furthest AS (PARTITION BY day, category ORDER BY abs(change_pct) DESC, product_id, source_id, currency)
QUALIFY rank <= 10
"""
