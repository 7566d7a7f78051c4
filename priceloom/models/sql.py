"""DuckDB reference SQL for the model queries that have exact results."""

DICTIONARY_TITLE_ENRICHMENT_SQL = """
WITH words AS (
    SELECT product_id, category, lower(unnest(runs)) AS token, generate_subscripts(runs, 1) AS place
    FROM (SELECT *, regexp_extract_all(title, '[A-Za-z0-9]+') AS runs FROM products)
),
keywords AS (
    SELECT token, category AS found_category, sum(count(DISTINCT product_id)) OVER (PARTITION BY token) AS uses
    FROM words WHERE category IS NOT NULL GROUP BY token, category
    QUALIFY uses >= 3 AND count(DISTINCT product_id) >= 0.7 * uses
),
votes AS (
    SELECT product_id, found_category, CAST(count(DISTINCT token) AS INT) AS keyword_count
    FROM words JOIN keywords USING (token) GROUP BY product_id, found_category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY keyword_count DESC, found_category) = 1
),
brands AS (SELECT DISTINCT brand FROM products WHERE regexp_full_match(brand, '[A-Za-z0-9]+')),
mentions AS (
    SELECT product_id, first(brand ORDER BY place, brand) AS found_brand
    FROM words JOIN brands ON token = lower(brand) GROUP BY product_id
)
SELECT product_id, found_category, coalesce(keyword_count, 0) AS keyword_count, found_brand
FROM products LEFT JOIN votes USING (product_id) LEFT JOIN mentions USING (product_id)
"""
