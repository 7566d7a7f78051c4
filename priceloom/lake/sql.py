"""DuckDB reference SQL for the lake queries. File counts and sizes are covered by other tests."""

from priceloom.functions.sql import (
    cents,
    json_boolean,
    json_integer,
    json_number,
    json_object,
    json_string,
)

DUMP_RECORDS_CTE = f"""
records AS (
    SELECT {json_integer("j", "product_id")} AS product_id, {json_integer("j", "source_id")} AS source_id,
           {json_string("j", "url")} AS url, {json_string("j", "title")} AS title,
           {json_integer("j", "category_id")} AS category_id, {json_string("j", "brand")} AS brand,
           {json_number("j", "price")} AS price, {json_string("j", "currency")} AS currency,
           {json_boolean("j", "in_stock")} AS in_stock, {json_string("j", "captured_at")} AS captured_at,
           {json_object("json_extract(j, '$.attrs')")} AS attrs,
           {json_string("j", "scrape_run_id")} AS scrape_run_id, {json_integer("j", "http_status")} AS http_status
    FROM (SELECT {json_object("line")} AS j FROM scrape_dump) WHERE j IS NOT NULL
)"""

_OFFERS_CTE = f"{DUMP_RECORDS_CTE}, offers AS (SELECT DISTINCT * FROM records WHERE http_status = 200)"

SILVER_LAKE_BUILD_SQL = f"""
WITH {DUMP_RECORDS_CTE}
SELECT left(captured_at, 7) AS month, product_id, source_id, category_id, captured_at, title, price, r.currency,
       in_stock, http_status, region, tier, vertical
FROM (SELECT DISTINCT * FROM records) r JOIN scrape_sources USING (source_id) JOIN categories USING (category_id)
"""

LAKE_MONTH_DELTA_BY_REGION_SQL = f"""
WITH means AS (
    SELECT month, product_id, source_id, region, avg(price) AS price FROM ({SILVER_LAKE_BUILD_SQL})
    WHERE http_status = 200 AND price IS NOT NULL GROUP BY ALL
)
SELECT a.region, sum(b.price - a.price) AS sum_delta, avg(b.price - a.price) AS avg_delta, count(*) AS n
FROM means a JOIN means b USING (product_id, source_id)
WHERE a.month = '2025-11' AND b.month = '2025-12' GROUP BY a.region
"""

DUMP_TOP_OFFERS_PER_SOURCE_SQL = f"""
WITH {_OFFERS_CTE}
SELECT source_id, CAST(row_number() OVER (PARTITION BY source_id ORDER BY price DESC, product_id DESC) AS INT) AS rn,
       product_id, price, CAST(rank() OVER by_price AS INT) AS price_rank,
       CAST(dense_rank() OVER by_price AS INT) AS price_dense_rank
FROM offers WHERE source_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
WINDOW by_price AS (PARTITION BY source_id ORDER BY price DESC) QUALIFY rn <= 3
"""

DUMP_LATEST_PRICE_CHANGE_SQL = f"""
WITH {_OFFERS_CTE}
SELECT *, latest_price - prev_price AS price_delta FROM (
    SELECT product_id, {cents("price")} AS latest_price, captured_at AS latest_captured_at,
           lag({cents("price")}) OVER series AS prev_price, lag(captured_at) OVER series AS prev_captured_at
    FROM offers WHERE product_id IS NOT NULL AND price IS NOT NULL AND captured_at IS NOT NULL
    WINDOW series AS (PARTITION BY product_id ORDER BY captured_at, source_id NULLS FIRST, price)
    QUALIFY lead(price) OVER series IS NULL
)
"""

DUMP_PRICE_BUCKETS_AND_WEIGHT_SQL = rf"""
WITH {_OFFERS_CTE}
SELECT product_id, source_id, price,
       CASE WHEN price IS NULL THEN 'unknown' WHEN price < 20 THEN 'low' WHEN price < 100 THEN 'mid' ELSE 'high' END
           AS bucket,
       coalesce({json_number("attrs", "weight_g")},
                TRY_CAST(regexp_extract({json_string("attrs", "weight_g")}, '^-?\d+(\.\d+)?$') AS DOUBLE)) AS weight_g
FROM offers
"""

CSV_PRODUCTS_TO_PARQUET_SQL = r"""
WITH judged AS (
    SELECT *, CASE
        WHEN len(f) <> 6 THEN 'wrong_field_count'
        WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'invalid_id'
        WHEN f[2] = '' THEN 'empty_sku'
        WHEN NOT regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN 'invalid_price'
        WHEN TRY_CAST(f[4] AS DOUBLE) <= 0 THEN 'non_positive_price'
        WHEN f[5] NOT IN ('true', 'false') THEN 'invalid_in_stock'
        WHEN NOT regexp_full_match(f[6], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN 'invalid_timestamp' END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM landing_lines WHERE file_name LIKE '%.csv' AND line_no <> 0)
)
SELECT file_name, line_no, reason, CAST(v[1] AS BIGINT) AS id, v[2] AS sku, v[3] AS category,
       CAST(v[4] AS DOUBLE) AS price, CAST(v[5] AS BOOLEAN) AS in_stock, v[6] AS scraped_at
FROM (SELECT *, CASE WHEN reason IS NULL THEN f END AS v FROM judged)
"""
