"""DuckDB equivalents of the crawl queries that can be expressed in SQL."""

from priceloom.functions.sql import (
    WHITE_SPACE,
    json_boolean,
    json_integer,
    json_number,
    json_object,
    json_present,
    json_string,
    strip_whitespace,
)

_API_CTE = f"""
api AS (
    SELECT fetch_id, fetched_at, product_id, CAST(fetched_at AS DATE) AS crawl_day, {json_object("body")} AS j
    FROM page_fetches WHERE kind = 'api' AND http_status = 200
)"""

_CURRENCY_CODE_PATTERN = "(?i:USD|EUR|GBP|JPY|CHF|CAD|AUD|CNY|INR)"

_ENTRIES_CTE = rf"""
listed AS (
    SELECT fetch_id, fetched_at, source_id, kind = 'listing' AND http_status = 200 AS is_listing_page,
           CAST(unnest(range(len(listings))) AS INT) AS position, unnest(listings) AS e
    FROM page_fetches
),
marked AS (
    SELECT *, {strip_whitespace("e.list_price")} AS shown, upper(regexp_extract(shown, '[$€£¥]|{_CURRENCY_CODE_PATTERN}')) AS marker,
           regexp_replace(shown, '[^-0-9.,]', '', 'g') AS figures,
           regexp_full_match(shown, '(- *)?([$€£¥]|{_CURRENCY_CODE_PATTERN} ) *-?[0-9., ]+|-?[0-9., ]+([$€£¥]| {_CURRENCY_CODE_PATTERN})') AS is_shaped,
           CASE WHEN contains(figures, '.') THEN regexp_matches(figures, ',\d*$')
                ELSE regexp_full_match(figures, '[^,]*,\d\d') END AS has_decimal_comma
    FROM listed
),
entries AS (
    SELECT *, CASE WHEN is_shaped AND regexp_matches(figures, '\d') THEN TRY_CAST(
                  CASE WHEN has_decimal_comma THEN replace(replace(figures, '.', ''), ',', '.')
                       ELSE replace(figures, ',', '') END AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN amount IS NULL THEN NULL WHEN marker = '$' THEN 'USD' WHEN marker = '€' THEN 'EUR'
                WHEN marker = '£' THEN 'GBP' WHEN marker = '¥' THEN 'JPY' ELSE marker END AS currency,
           CASE WHEN e.sku IS NULL THEN 'missing_sku' WHEN e.title IS NULL THEN 'missing_title'
                WHEN e.list_price IS NULL THEN 'missing_price' WHEN e.url IS NULL THEN 'missing_url' END AS reason,
           regexp_replace({strip_whitespace("e.title")}, '[{WHITE_SPACE}]+', ' ', 'g') AS title, {strip_whitespace("e.url")} AS url
    FROM marked
)"""

_REQUIRED_VALUES = [
    *(json_integer("j", name) for name in ("id", "seller_id", "review_count")),
    *(json_string("j", name) for name in ("slug", "url", "category", "brand")),
    json_boolean("j", "in_stock"),
]

PRODUCT_RECORD_GATE_SQL = f"""
WITH {_API_CTE},
judged AS (
    SELECT *, {json_number("j", "price")} AS price, CASE WHEN j IS NULL THEN 'malformed' ELSE concat_ws(',',
        CASE WHEN ({json_string("j", "currency")} IN ('USD', 'EUR', 'GBP', 'CAD')) IS NOT TRUE THEN 'bad_currency' END,
        CASE WHEN {" OR ".join(f"{value} IS NULL" for value in _REQUIRED_VALUES)} THEN 'bad_field' END,
        CASE WHEN {json_number("j", "rating")} IS NULL
              AND ({json_present("j", "rating")} OR {json_integer("j", "review_count")} IS DISTINCT FROM 0)
             THEN 'bad_rating' END,
        CASE WHEN coalesce({strip_whitespace(json_string("j", "title"))}, '') = '' THEN 'empty_title' END,
        CASE WHEN NOT {json_present("j", "price")} THEN 'missing_price' WHEN price IS NULL THEN 'price_na'
             WHEN price <= 0 THEN 'negative_price' END,
        CASE WHEN contains({json_string("j", "description")}, '[TRNC]') IS NOT FALSE THEN 'truncated' END
    ) END AS reasons
    FROM api
)
SELECT fetch_id, reasons = '' AS is_clean, reasons, price, {json_boolean("j", "shipping_info.free")} AS shipping_free,
       {json_integer("j", "shipping_info.eta_days", "INT")} AS shipping_eta_days,
       {json_string("j", "shipping_info.carrier")} AS shipping_carrier
FROM judged
"""

FIELD_COMPLETENESS_ALERTS_SQL = f"""
WITH {_API_CTE},
records AS (
    SELECT crawl_day, CAST(j AS MAP(VARCHAR, JSON)) AS fields, count(*) OVER (PARTITION BY crawl_day) AS records
    FROM api WHERE j IS NOT NULL
)
SELECT crawl_day, field, records,
       count(*) FILTER ({strip_whitespace("json_extract_string(fields[field], '$')")} <> '') AS complete,
       complete / records AS completeness, CASE WHEN field IN ('price', 'title') THEN 0.9e0 END AS threshold,
       (completeness < threshold) IS TRUE AS alert
FROM (SELECT *, unnest(list_distinct(map_keys(fields) || ['price', 'title'])) AS field FROM records)
GROUP BY crawl_day, field, records
"""

RENDER_BUDGET_COSTS_SQL = f"""
WITH {_API_CTE},
latest AS (
    SELECT crawl_day, {json_number("j", "review_count")} > 0 AS needs FROM api
    WHERE j IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_day, product_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
choices AS (
    SELECT *, unnest(['none', 'all', 'routed']) AS policy, unnest([false, true, needs]) AS rendered FROM latest
)
SELECT crawl_day, policy, count(*) AS n_products, count(*) FILTER (rendered) AS n_rendered,
       n_products + 7e0 * n_rendered AS cost, cost / n_products * 1e6 AS cost_per_million,
       coalesce(avg(CAST(rendered AS INT)) FILTER (needs), 1) AS completeness, completeness >= 0.98 AS meets_target
FROM choices GROUP BY crawl_day, policy
"""

CRAWL_FETCH_METRICS_SQL = """
WITH fetches AS (SELECT *, CAST(fetched_at AS DATE) AS crawl_day FROM page_fetches)
SELECT crawl_day, kind, 'pages_fetched' AS metric, '' AS label, count(*) FILTER (http_status // 100 = 2) AS value
FROM fetches GROUP BY ALL
UNION ALL
SELECT crawl_day, kind, 'fetch_errors', coalesce('http_' || http_status, 'timeout'), count(*)
FROM fetches WHERE http_status // 100 IS DISTINCT FROM 2 GROUP BY ALL
UNION ALL
SELECT crawl_day, kind, 'latency_bucket', bound, count(*) FILTER (latency_ms <= CAST(bound AS DOUBLE))
FROM (SELECT *, unnest(['50', '100', '250', '500', '1000', '2500', '10000', '+Inf']) AS bound FROM fetches) GROUP BY ALL
UNION ALL
SELECT crawl_day, kind, 'latency_sum_ms', '', CAST(coalesce(sum(latency_ms), 0) AS BIGINT) FROM fetches GROUP BY ALL
"""

CRAWL_CATALOG_COVERAGE_SQL = """
SELECT CAST(fetched_at AS DATE) AS crawl_day, count(DISTINCT p.product_id) FILTER (http_status = 200) AS reached,
       count(DISTINCT p.product_id) - reached AS failed,
       (SELECT count(*) FROM products) - count(DISTINCT p.product_id) AS not_tried,
       count(DISTINCT f.product_id) - count(DISTINCT p.product_id) AS unknown
FROM page_fetches f LEFT JOIN products p ON f.product_id = p.product_id WHERE f.product_id IS NOT NULL GROUP BY 1
"""

LISTING_CATEGORY_TIERS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT e.category, count(*) AS listing_count, avg(e.price_cents / 100) AS avg_price_usd,
       count(*) FILTER (tier = 1) AS tier_1, count(*) FILTER (tier = 2) AS tier_2, count(*) FILTER (tier = 3) AS tier_3
FROM listed LEFT JOIN scrape_sources USING (source_id) WHERE is_listing_page AND e IS NOT NULL GROUP BY 1
"""

LISTING_PAGE_SUMMARY_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT fetch_id, CAST(count(e) AS INT) AS listing_count,
       CAST(coalesce(sum(e.price_cents), 0) AS DECIMAL(30, 0)) * 0.01 AS total_price_usd,
       total_price_usd / nullif(listing_count, 0) AS avg_price_usd,
       list_sort(list_distinct(list(e.category))) AS categories
FROM page_fetches LEFT JOIN listed USING (fetch_id) WHERE kind = 'listing' AND http_status = 200 GROUP BY fetch_id
"""

LISTING_PRICE_TEXT_PARSE_SQL = f"""
WITH {_ENTRIES_CTE} SELECT fetch_id, position, amount, currency, currency || ' ' || amount AS canonical FROM entries
"""

LISTING_RECORD_NORMALIZE_SQL = rf"""
WITH {_ENTRIES_CTE}
SELECT fetch_id, position, reason, e.sku, title, url, e.in_stock IS NOT FALSE AS in_stock,
       TRY_CAST(regexp_extract(e.quantity, '^(?:\D*[^-\d])?(\d+)', 1) AS BIGINT) AS quantity
FROM entries WHERE reason IS NULL
UNION ALL BY NAME
SELECT fetch_id, position, reason FROM entries WHERE reason IS NOT NULL
"""

LISTING_CATALOG_UPSERT_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT e.sku, title, url, amount AS price_amount, currency, e.in_stock IS NOT FALSE AS in_stock,
       fetched_at AS updated_at
FROM entries WHERE is_listing_page AND reason IS NULL AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.sku ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
"""

RECRAWL_SCHEDULE_SQL = """
WITH steps AS (
    SELECT *, row_number() OVER w > 1 AND (price IS DISTINCT FROM lag(price) OVER w
              OR currency <> lag(currency) OVER w OR in_stock <> lag(in_stock) OVER w) AS is_change
    FROM price_snapshots WINDOW w AS (PARTITION BY product_id, source_id ORDER BY captured_at, snapshot_id)
),
rates AS (
    SELECT product_id, source_id, count(*) AS scrapes, count(*) FILTER (is_change) AS changes,
           max(captured_at) AS last_scraped_at,
           ln((scrapes - 0.5) / (scrapes - changes - 0.5)) * (scrapes - 1) * 86400000000
               / nullif(epoch_us(max(captured_at)) - epoch_us(min(captured_at)), 0) AS changes_per_day
    FROM steps GROUP BY product_id, source_id
),
limits AS (
    SELECT known[CAST(round(0.95 * (len(known) - 1)) AS BIGINT) + 1] AS hot,
           known[CAST(round(0.6 * (len(known) - 1)) AS BIGINT) + 1] AS warm
    FROM (SELECT list(changes_per_day ORDER BY changes_per_day) AS known FROM rates WHERE changes_per_day IS NOT NULL)
)
SELECT *,
       CASE WHEN changes_per_day > (SELECT hot FROM limits) THEN 'hot'
            WHEN changes_per_day > (SELECT warm FROM limits) THEN 'warm' ELSE 'cold' END AS refresh_tier,
       last_scraped_at + CASE WHEN changes_per_day > (SELECT hot FROM limits) THEN INTERVAL 15 MINUTES
                              WHEN changes_per_day > (SELECT warm FROM limits) THEN INTERVAL 4 HOURS
                              ELSE INTERVAL 1 DAY END AS next_due_at
FROM rates
"""

CRAWL_LOAD_PROFILE_SQL = """
WITH sent AS (SELECT *, CAST(fetched_at AS DATE) AS crawl_day FROM page_fetches),
edges AS (
    SELECT crawl_day, source_id, unnest([fetched_at, fetched_at + to_milliseconds(latency_ms)]) AS moment,
           unnest([1, -1]) AS step
    FROM sent WHERE latency_ms > 0
),
peaks AS (
    SELECT crawl_day, source_id, CAST(max(in_flight) AS BIGINT) AS peak
    FROM (SELECT *, sum(step) OVER (PARTITION BY crawl_day, source_id ORDER BY moment) AS in_flight FROM edges)
    GROUP BY ALL
)
SELECT crawl_day, source_id, count(*) AS requests, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) / count(DISTINCT url) AS amplification, CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes,
       max(in_second) AS peak_per_second, coalesce(max(peak), 0) AS peak_in_flight
FROM (SELECT *, count(*) OVER (PARTITION BY source_id, date_trunc('second', fetched_at)) AS in_second FROM sent)
LEFT JOIN peaks USING (crawl_day, source_id)
GROUP BY crawl_day, source_id
"""
