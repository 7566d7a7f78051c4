"""DuckDB reference SQL for the marketplace queries."""

from priceloom.functions.sql import rounded_mean, rounded_ratio

_BASE_CTES = """
observations AS (
    SELECT shop_code, product_code, event_time, ingested_at, price, currency,
           CAST(price * CASE currency WHEN 'USD' THEN 1 WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 END
                AS DECIMAL(18, 4)) AS price_usd
    FROM shop_events WHERE event_type = 'price_observed' AND shop_code IS NOT NULL AND product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_code, product_code, event_time ORDER BY ingested_at, event_id) = 1
),
shop_changes AS (
    SELECT * FROM shop_events
    WHERE event_type IN ('shop_registered', 'shop_renamed', 'shop_tier_changed') AND shop_code IS NOT NULL
),
product_changes AS (
    SELECT * FROM shop_events
    WHERE event_type IN ('product_discovered', 'product_attrs_changed') AND product_code IS NOT NULL
    QUALIFY event_type = 'product_attrs_changed'
         OR row_number() OVER (PARTITION BY product_code, event_type ORDER BY event_time, event_id) = 1
),
listing_changes AS (
    SELECT *, event_type <> 'product_delisted' AS is_active FROM shop_events
    WHERE event_type IN ('product_discovered', 'product_relisted', 'product_delisted')
      AND shop_code IS NOT NULL AND product_code IS NOT NULL
)"""


def _build_as_of_sql(
    entity: str, attribute: str, as_of_time: str = "o.event_time"
) -> str:
    """Build a correlated subquery for a shop or product attribute of outer row ``o`` at ``as_of_time``."""
    return f"""(
        SELECT c.{attribute} FROM {entity}_changes c
        WHERE c.{entity}_code = o.{entity}_code AND c.event_time <= {as_of_time} AND c.{attribute} IS NOT NULL
        ORDER BY c.event_time DESC, c.event_id DESC LIMIT 1)"""


def _build_scd2_sql(entity: str, *attributes: str) -> str:
    column_list = ", ".join(attributes)
    return f"""
WITH {_BASE_CTES},
states AS (
    SELECT o.*, {", ".join(f"{_build_as_of_sql(entity, name)} AS {name}" for name in attributes)}
    FROM (SELECT DISTINCT {entity}_code, event_time FROM {entity}_changes) o
),
versions AS (
    SELECT * FROM states
    QUALIFY [{column_list}] IS DISTINCT FROM lag([{column_list}]) OVER (PARTITION BY {entity}_code ORDER BY event_time)
)
SELECT {entity}_code, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY {entity}_code ORDER BY event_time) AS valid_to, {column_list}
FROM versions
"""


SHOP_LOG_RELATIONAL_LOAD_SQL = f"WITH {_BASE_CTES} SELECT * FROM observations"

SHOP_HISTORY_SCD2_SQL = _build_scd2_sql("shop", "shop_name", "country", "tier")

PRODUCT_HISTORY_SCD2_SQL = _build_scd2_sql("product", "title", "brand", "category")

LISTING_STATE_INTERVALS_SQL = f"""
WITH {_BASE_CTES},
instants AS (
    SELECT * FROM listing_changes
    QUALIFY event_id = max(event_id) OVER (PARTITION BY shop_code, product_code, event_time)
),
flips AS (
    SELECT * FROM instants
    QUALIFY is_active IS DISTINCT FROM lag(is_active) OVER (PARTITION BY shop_code, product_code ORDER BY event_time)
)
SELECT shop_code, product_code, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY shop_code, product_code ORDER BY event_time) AS valid_to, is_active
FROM flips
"""

STAR_SCHEMA_BUILD_SQL = f"""
WITH {_BASE_CTES}
SELECT shop_code, product_code, event_time, price_usd, {_build_as_of_sql("shop", "shop_name")} AS shop_name,
       {_build_as_of_sql("shop", "country")} AS country, {_build_as_of_sql("shop", "tier")} AS tier,
       {_build_as_of_sql("product", "brand")} AS brand, {_build_as_of_sql("product", "category")} AS category,
       strftime(event_time, '%Y-%m') AS month, year(event_time) || '-Q' || quarter(event_time) AS quarter
FROM observations o
"""

ACTIVE_AND_LOST_LISTINGS_SQL = f"""
WITH {_BASE_CTES},
listings AS (
    SELECT * FROM listing_changes
    QUALIFY row_number() OVER (PARTITION BY shop_code, product_code ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT shop_code, count(*) FILTER (is_active) AS active_listings,
       coalesce(list(struct_pack(product_code, delisted_date := CAST(event_time AS DATE)) ORDER BY product_code)
                FILTER (NOT is_active AND year(event_time) = 2025), []) AS lost_listings
FROM listings GROUP BY shop_code
"""

LATEST_PRICE_BOARD_SQL = f"""
WITH {_BASE_CTES}
SELECT product_code, shop_code, event_time, price_usd FROM observations
QUALIFY event_time = max(event_time) OVER (PARTITION BY shop_code, product_code)
"""

DAILY_PRICE_BAND_SQL = f"""
WITH {_BASE_CTES},
observed AS (
    SELECT *, CAST(event_time AS DATE) AS day FROM observations
    WHERE event_time >= '2025-01-01' AND event_time < '2025-03-02'
),
spine AS (
    SELECT product_code, DATE '2025-01-01' + CAST(unnest(range(60)) AS INT) AS day
    FROM (SELECT DISTINCT product_code FROM observed)
)
SELECT product_code, day, count(event_time) AS observation_count, min(price_usd) AS min_price_usd,
       max(price_usd) AS max_price_usd, {rounded_mean("price_usd", 18, 4)} AS avg_price_usd
FROM spine LEFT JOIN observed USING (product_code, day) GROUP BY product_code, day
"""

PRICE_BY_COUNTRY_AND_TIER_ASOF_SQL = f"""
WITH {_BASE_CTES}
SELECT country, tier, count(*) AS observation_count, {rounded_mean("price_usd", 18, 4)} AS avg_price_usd
FROM (
    SELECT price_usd, {_build_as_of_sql("shop", "country")} AS country, {_build_as_of_sql("shop", "tier")} AS tier
    FROM observations o WHERE event_time >= '2025-01-01' AND event_time < '2025-07-01'
)
GROUP BY country, tier
"""

MONTHLY_CATEGORY_RESTATEMENT_SQL = f"""
WITH {_BASE_CTES}
SELECT month, category, count(*) AS observation_count, {rounded_mean("price_usd", 18, 4)} AS avg_price_usd_all,
       count(*) FILTER (in_time) AS count_by_cutoff,
       {rounded_mean("CASE WHEN in_time THEN price_usd END", 18, 4)} AS avg_price_usd_by_cutoff
FROM (
    SELECT price_usd, strftime(event_time, '%Y-%m') AS month, {_build_as_of_sql("product", "category")} AS category,
           ingested_at <= date_trunc('month', event_time) + INTERVAL 1 MONTH AS in_time
    FROM observations o WHERE year(event_time) = 2025
)
GROUP BY month, category
"""

TOP_BRANDS_PER_QUARTER_SQL = f"""
WITH {_BASE_CTES}
SELECT quarter, CAST(row_number() OVER (PARTITION BY quarter ORDER BY count(*) DESC, brand) AS INT) AS rank, brand,
       count(*) AS observation_count
FROM (
    SELECT '2025-Q' || quarter(event_time) AS quarter, {_build_as_of_sql("product", "brand")} AS brand
    FROM observations o WHERE year(event_time) = 2025
)
WHERE brand IS NOT NULL GROUP BY quarter, brand QUALIFY rank <= 5
"""

POINT_IN_TIME_ATTRIBUTES_SQL = f"""
WITH {_BASE_CTES}
SELECT *, earlier_value IS DISTINCT FROM later_value AS differs FROM (
    SELECT 'product' AS entity, product_code AS code,
           {_build_as_of_sql("product", "brand", "'2024-04-01'")} AS earlier_value,
           {_build_as_of_sql("product", "brand", "'2024-07-01'")} AS later_value
    FROM product_changes o WHERE event_type = 'product_discovered'
    UNION ALL
    SELECT DISTINCT 'shop', shop_code, {_build_as_of_sql("shop", "shop_name", "'2024-09-01'")},
           {_build_as_of_sql("shop", "shop_name", "'infinity'")}
    FROM shop_changes o WHERE event_type = 'shop_renamed' AND event_time < '2024-09-01'
)
"""

GOLD_TIER_DISCOVERIES_SQL = f"""
WITH {_BASE_CTES},
listings AS (
    SELECT shop_code, product_code, min(event_time) AS event_time FROM listing_changes
    WHERE event_type = 'product_discovered' GROUP BY shop_code, product_code
),
gold AS (SELECT * FROM listings o WHERE {_build_as_of_sql("shop", "tier")} = 'gold')
SELECT false AS is_total, shop_code, count(*) AS gold_discovered_listings FROM gold GROUP BY shop_code
UNION ALL SELECT true, 'TOTAL', count(*) FROM gold
"""

LATE_ARRIVAL_SHARE_SQL = f"""
WITH {_BASE_CTES}
SELECT CAST(grouping(m, c) AS INT) AS total_level, CASE WHEN grouping(m) = 1 THEN 'ALL' ELSE m END AS month,
       CASE WHEN grouping(c) = 1 THEN 'ALL' ELSE c END AS currency, count(*) AS observation_count,
       count(*) FILTER (is_late) AS late_count, {rounded_ratio("count_if(is_late)", "count(*)", 5, 4)} AS late_share
FROM (
    SELECT strftime(event_time, '%Y-%m') AS m, currency AS c, ingested_at > event_time + INTERVAL 24 HOURS AS is_late
    FROM observations
)
GROUP BY CUBE (m, c) HAVING count(*) > 0
"""

CLIENT_PRICE_DROPS_SQL = f"""
WITH {_BASE_CTES},
drops AS (
    SELECT * FROM observations
    QUALIFY price_usd <= 0.8 * lag(price_usd) OVER (PARTITION BY shop_code, product_code ORDER BY event_time)
),
trackings AS (
    SELECT client_code, product_code, min(event_time) AS since FROM shop_events
    WHERE event_type = 'product_tracked' AND client_code IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL
)
SELECT client_code, count(DISTINCT t.product_code) AS tracked_products, count(d.event_time) AS price_drop_count
FROM trackings t LEFT JOIN drops d ON d.product_code = t.product_code AND d.event_time >= t.since
GROUP BY client_code
"""

CLIENT_DELIVERY_LEVELS_SQL = f"""
WITH {_BASE_CTES},
trackings AS (
    SELECT client_code, product_code, min(event_time) AS since FROM shop_events
    WHERE event_type = 'product_tracked' AND client_code IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT client_id, strftime(event_time, '%Y-%m') AS month, count(*) AS observations,
           count(*) FILTER (ingested_at > event_time + to_minutes(freshness_deadline_minutes)) AS late
    FROM trackings JOIN observations USING (product_code) JOIN delivery_terms USING (client_code)
    WHERE event_time >= since GROUP BY ALL
)
SELECT client_id, client_code, month, observations, late, (observations - late) / observations AS on_time_share,
       100 * late / nullif((100 - availability_target_pct) * observations, 0) AS error_budget_used,
       100 * late > (100 - availability_target_pct) * observations AS is_breach,
       if(is_breach, penalty_usd_per_breach, 0) AS penalty_usd
FROM counts JOIN delivery_terms USING (client_id)
"""

LOST_LISTINGS_SQL = f"SELECT shop_code, unnest(lost_listings, max_depth := 2) FROM ({ACTIVE_AND_LOST_LISTINGS_SQL})"

CLIENT_FEED_DELIVERY_SQL = """
WITH arrivals AS (
    SELECT product_code, event_time, ingested_at, event_id, CAST(ingested_at AS DATE) AS delivery_day FROM shop_events
    WHERE event_type = 'price_observed' AND shop_code IS NOT NULL AND product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_code, product_code, event_time ORDER BY ingested_at, event_id) = 1
),
due AS (
    SELECT DISTINCT client_id, delivery_batch_size, a.* FROM arrivals a
    JOIN shop_events t
      ON t.event_type = 'product_tracked' AND t.product_code = a.product_code AND t.event_time <= a.event_time
    JOIN delivery_terms USING (client_code)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, delivery_day ORDER BY ingested_at, event_id) AS n FROM due
)
SELECT client_id, delivery_day, (n - 1) // greatest(delivery_batch_size, 1) + 1 AS batch_no, count(*) AS record_count,
       count(DISTINCT product_code) AS product_count, arg_min(event_id, n) AS first_event_id,
       arg_max(event_id, n) AS last_event_id, max(ingested_at) AS ready_at
FROM numbered GROUP BY ALL
"""
