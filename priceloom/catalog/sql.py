"""DuckDB SQL equivalents of the catalog queries."""

import string

from priceloom.functions.sql import json_object, json_string, rounded_ratio
from priceloom.pricing.sql import CATEGORY_ROOTS_CTE

CATEGORY_TREE_ROLLUP_SQL = f"""
WITH RECURSIVE {CATEGORY_ROOTS_CTE},
subtrees AS (
    SELECT root_id, root_name AS root_category, count(*) AS subtree_category_count,
           count(*) FILTER (NOT EXISTS (SELECT 1 FROM categories k WHERE k.parent_id = c.category_id)) AS leaf_count,
           max(level) AS max_depth,
           CAST(sum((SELECT count(*) FROM products p WHERE p.category_id = c.category_id)) AS BIGINT) AS product_count
    FROM categories c JOIN roots USING (category_id) GROUP BY root_id, root_name
)
SELECT *, {rounded_ratio("product_count * 100", "sum(product_count) OVER ()", 5, 2)} AS product_share_pct FROM subtrees
"""

CATALOG_DOCUMENT_FILTERS_SQL = f"""
WITH described AS (
    SELECT *, {json_string("j", "color")} AS color, {json_string("j", "material")} AS material
    FROM (SELECT *, {json_object("attrs")} AS j FROM products)
)
SELECT filter_name, product_id, title, price FROM (
    SELECT 'black' AS filter_name, * FROM described WHERE color = 'black'
    UNION ALL SELECT 'green_steel', * FROM described WHERE color = 'green' AND material = 'steel'
    UNION ALL SELECT 'bamboo_under_150', * FROM described WHERE material = 'bamboo' AND price < 150
    UNION ALL SELECT 'electronics_on_sale', * FROM described
    WHERE in_stock AND category = 'electronics' AND list_contains(tags, 'sale')
)
"""

CATALOG_TITLE_SEARCH_SQL = f"""
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY price, product_id) AS INT) AS rank, product_id, title,
       price, count(*) OVER (PARTITION BY term) AS match_count
FROM (SELECT *, unnest(['titanium', '100%', 'maker''s', 'k_t', ''' OR 1=1 --']) AS term FROM products)
WHERE contains(translate(title, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), lower(term))
QUALIFY rank <= 50
"""

PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT product_id, count(r) AS review_count,
       [count(*) FILTER (r.rating = 1), count(*) FILTER (r.rating = 2), count(*) FILTER (r.rating = 3),
        count(*) FILTER (r.rating = 4), count(*) FILTER (r.rating = 5)] AS rating_counts,
       avg(r.rating) FILTER (r.rating BETWEEN 1 AND 5) AS avg_rating,
       coalesce(list(r ORDER BY r.created_at DESC NULLS LAST, r.rating DESC NULLS LAST) FILTER (r IS NOT NULL), [])[:10]
           AS newest
FROM products LEFT JOIN (SELECT product_id, unnest(reviews) AS r FROM products) USING (product_id)
GROUP BY product_id
"""

CATALOG_CATEGORY_STATS_SQL = """
WITH scoped AS (
    SELECT false AS is_total, category, brand, price, in_stock FROM products
    UNION ALL SELECT true, NULL, brand, price, in_stock FROM products
),
brands AS (SELECT is_total, category, brand, count(*) AS products FROM scoped WHERE brand IS NOT NULL GROUP BY ALL)
SELECT is_total, category, count(*) AS product_count, count(*) FILTER (in_stock) AS in_stock_count,
       sum(price) AS price_sum, avg(price) AS avg_price,
       (SELECT coalesce(list(struct_pack(brand, products) ORDER BY products DESC, brand), [])[:10] FROM brands b
        WHERE b.is_total = s.is_total AND b.category IS NOT DISTINCT FROM s.category) AS top_brands
FROM scoped s GROUP BY is_total, category
"""

CATALOG_CURSOR_PAGES_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, product_id DESC) - 1 AS n FROM products)
SELECT n // 100 + 1 AS page_no, min(n) AS row_offset, list(product_id ORDER BY n) AS product_ids,
       CASE WHEN max(n) < (SELECT max(n) FROM numbered) THEN arg_max(created_at, n) END AS next_created_at,
       CASE WHEN max(n) < (SELECT max(n) FROM numbered) THEN arg_max(product_id, n) END AS next_product_id
FROM numbered GROUP BY 1
"""

CATALOG_NDJSON_EXPORT_SQL = """
SELECT product_id AS id, row_number() OVER (ORDER BY product_id) AS position, seller.seller_id, category_id, title,
       price, in_stock, strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at
FROM products
"""

CATALOG_PARTIAL_UPDATE_SQL = """
WITH scraped AS (
    SELECT product_id, price FROM price_snapshots WHERE currency = 'USD' AND price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
SELECT product_id, coalesce(s.price, p.price) AS price, coalesce(s.price <> p.price, false) AS price_changed, title,
       attrs, tags, seller
FROM products p LEFT JOIN scraped s USING (product_id)
"""
