"""DuckDB equivalents of the feed queries."""

from priceloom.functions.sql import (
    iso_time,
    json_boolean,
    json_number,
    json_object,
    json_present,
    json_string,
    rounded_mean,
)

_LINES_CTE = f"""
lines AS (
    SELECT *, {json_string("j", "source_site")} AS source_site, {json_string("j", "product_url")} AS product_url,
           {json_string("j", "title")} AS title, {json_string("j", "category")} AS category,
           {json_string("j", "currency")} AS currency, {json_boolean("j", "in_stock")} AS in_stock,
           {iso_time(json_string("j", "scraped_at"))} AS scraped_at,
           {json_number("j", "seller_rating")} AS seller_rating, {json_string("j", "price")} AS price_text,
           CASE category WHEN 'electronics' THEN 9730 WHEN 'kitchen' THEN 1410 WHEN 'apparel' THEN 1210
                WHEN 'toys' THEN 1000 WHEN 'tools' THEN 2030 WHEN 'beauty' THEN 630 WHEN 'grocery' THEN 200
                ELSE 16070 END AS ceiling
    FROM (SELECT dt, line_no, {json_object("line")} AS j FROM daily_feed)
)"""

_ORIGINAL_KEYS = "['source_site', 'product_url', 'title', 'category', 'price', 'currency', 'in_stock', 'scraped_at']"

_CHECKED_CTE = rf"""{_LINES_CTE},
priced AS (
    SELECT *, coalesce({json_number("j", "price", "DECIMAL(12, 2)")}, TRY_CAST(CASE
        WHEN regexp_full_match(price_text, '-?[$€£](\d+|\d{{1,3}}(,\d\d\d)+)(\.\d+)?')
            THEN regexp_replace(price_text, '[$€£,]', '', 'g')
        WHEN regexp_full_match(price_text, '-?(\d+|\d{{1,3}}(\.\d\d\d)+)(,\d+)? (USD|EUR|GBP)')
            THEN replace(replace(price_text[:-5], '.', ''), ',', '.') END AS DECIMAL(12, 2))) AS price
    FROM lines WHERE j IS NOT NULL
),
checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN category IS NULL THEN 'category' END,
        CASE WHEN (currency IN ('USD', 'EUR', 'GBP')) IS NOT TRUE THEN 'currency' END,
        CASE WHEN in_stock IS NULL THEN 'in_stock' END,
        CASE WHEN (price > 0 AND price <= ceiling) IS NOT TRUE THEN 'price' END,
        CASE WHEN starts_with(product_url, '/products/') IS NOT TRUE THEN 'product_url' END,
        CASE WHEN CAST(scraped_at AS DATE) IS DISTINCT FROM dt THEN 'scraped_at' END,
        CASE WHEN {json_present("j", "seller_rating")} AND (seller_rating BETWEEN 1 AND 5) IS NOT TRUE
             THEN 'seller_rating' END,
        CASE WHEN source_site IS NULL THEN 'source_site' END,
        CASE WHEN title IS NULL THEN 'title' END,
        CASE WHEN NOT list_has_all({_ORIGINAL_KEYS} || ['seller_rating'], json_keys(j)) THEN 'unknown_key' END
    ) AS failed_rules
    FROM priced
)"""

FEED_QUARANTINE_AND_ALERTS_SQL = f"""
WITH {_LINES_CTE},
judged AS (
    SELECT dt, line_no, CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN NOT {json_present("j", "product_url")} THEN 'missing_product_url'
        WHEN {json_number("j", "price")} <= 0 OR {json_number("j", "price")} > ceiling THEN 'invalid_price'
        WHEN (currency IN ('USD', 'EUR', 'GBP')) IS NOT TRUE THEN 'unknown_currency'
        WHEN CAST(scraped_at AS DATE) IS DISTINCT FROM dt THEN 'invalid_scraped_at' END AS reason
    FROM lines
)
SELECT dt, line_no, CASE WHEN reason = 'malformed' THEN 'ingest' WHEN reason IS NOT NULL THEN 'validate' END AS stage,
       reason, count(reason) OVER (PARTITION BY dt) > 0.03 * count(*) OVER (PARTITION BY dt) AS day_alert
FROM judged
"""

FEED_CONTRACT_GATE_SQL = f"""
WITH {_CHECKED_CTE} SELECT dt, line_no, price, failed_rules, failed_rules = '' AS passed FROM checked
"""

FEED_CORE_UPSERT_SQL = f"""
WITH {_CHECKED_CTE}
SELECT source_site, product_url, scraped_at, dt, title, category, price, currency, in_stock, seller_rating
FROM checked WHERE failed_rules = ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY source_site, product_url, scraped_at)
"""

FEED_DAILY_LOAD_END_TO_END_SQL = f"""
SELECT dt, category, currency, count(*) AS n_records, {rounded_mean("price", 12, 2)} AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM ({FEED_CORE_UPSERT_SQL}) GROUP BY dt, category, currency
"""

FEED_SCHEMA_DRIFT_ALERTS_SQL = f"""
WITH {_LINES_CTE},
records AS (SELECT dt, j, count(*) OVER (PARTITION BY dt) AS total FROM lines WHERE j IS NOT NULL),
fields AS (SELECT *, unnest(list_distinct({_ORIGINAL_KEYS} || json_keys(j))) AS field FROM records),
typed AS (
    SELECT *, list_contains({_ORIGINAL_KEYS}, field) AS is_known,
           json_type(j, CASE WHEN is_known THEN '$.' || field ELSE '$' END) AS kind
    FROM fields
),
shares AS (
    SELECT dt, field, CASE
        WHEN NOT is_known THEN 'unknown'
        WHEN kind IS NULL OR kind = 'NULL' THEN 'missing'
        WHEN NOT CASE field WHEN 'price' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 WHEN 'in_stock' THEN kind = 'BOOLEAN' ELSE kind = 'VARCHAR' END THEN 'wrong_type' END AS deviation,
           count(*) AS records, count(*) / min(total) AS share
    FROM typed GROUP BY 1, 2, 3
)
SELECT *, share > 0.2 AS is_drift,
       share > 0.2 AND count_if(share > 0.2) OVER (PARTITION BY field, deviation ORDER BY dt) = 1 AS is_new
FROM shares WHERE deviation IS NOT NULL
"""

FEED_SILVER_DAY_PARTITIONS_SQL = f"""
WITH {_LINES_CTE},
records AS (
    SELECT DISTINCT ON (dt, list_sort(map_entries(CAST(j AS MAP(VARCHAR, JSON))))) dt, j FROM lines WHERE j IS NOT NULL
)
SELECT dt, count(*) AS row_count,
       count(DISTINCT json_extract(j, '$.product_url')) FILTER ({json_present("j", "product_url")}) AS distinct_urls,
       count(*) FILTER ({json_present("j", "price")}) AS with_price,
       count(*) FILTER ({json_present("j", "currency")}) AS with_currency,
       count(*) FILTER ({json_present("j", "currency_code")}) AS with_currency_code,
       count(*) FILTER ({json_present("j", "seller_rating")}) AS with_seller_rating
FROM records GROUP BY dt
"""

FEED_DRIFT_HOLD_AND_RELEASE_SQL = f"""
WITH {_CHECKED_CTE},
broken AS (
    SELECT run_no, dt, records, unnest(list_distinct(string_split(failed_rules, ',') || [
        CASE WHEN run_no <= 2 AND price_text IS NOT NULL THEN 'price' END,
        CASE WHEN run_no = 1 AND list_contains(json_keys(j), 'seller_rating') THEN 'unknown_key' END])) AS rule
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no
          FROM (SELECT *, count(*) OVER (PARTITION BY dt) AS records FROM checked))
),
holds AS (
    SELECT run_no, dt, string_agg(rule, ',' ORDER BY rule) AS drift_rules
    FROM (SELECT run_no, dt, rule FROM broken WHERE rule <> '' GROUP BY ALL HAVING 5 * count(*) > max(records))
    GROUP BY ALL
),
stored AS (SELECT dt, count(*) AS n, sum(price) AS total FROM ({FEED_CORE_UPSERT_SQL}) GROUP BY dt)
SELECT run_no, dt,
       CASE WHEN holds.drift_rules IS NOT NULL THEN 'held' WHEN run_no = 1 THEN 'loaded'
            WHEN lag(holds.drift_rules) OVER (PARTITION BY dt ORDER BY run_no) IS NOT NULL THEN 'released'
            ELSE 'unchanged' END AS status,
       coalesce(holds.drift_rules, '') AS drift_rules,
       if(holds.drift_rules IS NULL, coalesce(n, 0), 0) AS core_rows,
       if(holds.drift_rules IS NULL, coalesce(total, 0), 0) AS price_sum
FROM (SELECT dt, unnest([1, 2, 3, 4]) AS run_no FROM (SELECT DISTINCT dt FROM daily_feed))
LEFT JOIN holds USING (run_no, dt) LEFT JOIN stored USING (dt)
"""
