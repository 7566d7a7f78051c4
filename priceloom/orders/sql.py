"""DuckDB reference SQL for the order queries."""

from priceloom.functions.sql import cents

_LINE_AMOUNT = cents("l_extendedprice")
_NOW = "(SELECT max(o_orderdate) FROM orders)"

ORDER_MARTS_BUILD_SQL = f"""
SELECT CAST(o_orderdate AS DATE) AS order_date, p_type AS category_family, coalesce(sum({_LINE_AMOUNT}), 0) AS gmv,
       count(DISTINCT o_orderkey) AS order_count, count(*) AS line_count
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE o_orderstatus <> 'P' GROUP BY 1, 2
"""

ORDER_FACT_INCREMENTAL_SQL = f"""
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate AS created_at, count(l_orderkey) AS line_count,
       coalesce(sum({_LINE_AMOUNT}), 0) AS line_total,
       CASE WHEN o_orderdate < '2000-01-01' THEN 1 ELSE 2 END AS loaded_in_run
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderdate IS NOT NULL GROUP BY 1, 2, 3
"""

ORDER_MODEL_TESTS_SQL = """
WITH order_flags AS (
    SELECT o_custkey IS NULL AS order_customer_not_null,
           count(*) OVER (PARTITION BY o_orderkey) > 1 AS order_key_unique,
           o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer) AS order_customer_exists,
           o_orderstatus NOT IN ('P', 'F', 'O') AS order_status_accepted
    FROM orders
),
line_flags AS (
    SELECT l_partkey IS NULL AS line_product_not_null,
           count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS line_key_unique,
           l_orderkey NOT IN (SELECT o_orderkey FROM orders) AS line_order_exists,
           l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part) AS line_product_exists,
           l_quantity IS NULL OR isnan(l_quantity) OR l_quantity <= 0 AS line_quantity_positive
    FROM lineitem
),
order_counts AS (SELECT count(*) AS rows_checked, count(nullif(COLUMNS(*), false)) FROM order_flags),
line_counts AS (SELECT count(*) AS rows_checked, count(nullif(COLUMNS(*), false)) FROM line_flags)
SELECT test_name, rows_checked, violations, violations = 0 AS passed FROM (
    (UNPIVOT order_counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME test_name VALUE violations)
    UNION ALL
    (UNPIVOT line_counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME test_name VALUE violations)
)
"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
SELECT *, stored_total - computed_total AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN stored_total IS NULL THEN 'no_total'
            WHEN stored_total <> computed_total THEN 'mismatch' ELSE 'ok' END AS status
FROM (
    SELECT o_orderkey AS order_id, {cents("o_totalprice")} AS stored_total, count(l_orderkey) AS line_count,
           coalesce(sum({_LINE_AMOUNT}), 0) AS computed_total
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY 1, 2
)
"""

CUSTOMER_ORDER_DASHBOARD_SQL = """
WITH nested AS (
    SELECT l_orderkey,
           list(struct_pack(product_title := p_name, quantity := l_quantity, line_price := l_extendedprice)
                ORDER BY l_linenumber, l_partkey, l_quantity, l_extendedprice) AS order_lines
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
)
SELECT o_custkey AS customer_id,
       CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) AS INT)
           AS position,
       o_orderkey AS order_id, o_orderstatus AS status, o_totalprice AS total_amount, o_orderdate AS created_at,
       coalesce(order_lines, []) AS order_lines
FROM orders LEFT JOIN nested ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL QUALIFY position <= 30
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH placed AS (
    SELECT *, {cents("o_totalprice")} AS amount, o_orderdate >= {_NOW} - INTERVAL 90 DAYS AS recent FROM orders
)
SELECT c_custkey AS customer_id, count(o_orderkey) AS order_count, coalesce(sum(amount), 0) AS total_spend,
       count(*) FILTER (recent) AS orders_90d, coalesce(sum(amount) FILTER (recent), 0) AS spend_90d,
       max(o_orderdate) FILTER (recent) AS last_order_at
FROM customer LEFT JOIN placed ON o_custkey = c_custkey GROUP BY c_custkey
"""

STUCK_ORDERS_BY_COUNTRY_SQL = f"""
SELECT n_name AS country,
       CAST(row_number() OVER (PARTITION BY n_name ORDER BY o_orderdate, o_orderkey) AS INT) AS position,
       o_orderkey AS order_id, o_orderdate AS created_at, o_totalprice AS total_amount, c_name AS customer_name,
       count(*) OVER (PARTITION BY n_name) AS stuck_count,
       avg(o_totalprice) FILTER (isfinite(o_totalprice)) OVER (PARTITION BY n_name) AS avg_amount
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderstatus = 'O' AND o_orderdate >= {_NOW} - INTERVAL 30 DAYS
QUALIFY position <= 200
"""

SELLER_REVENUE_LEADERBOARD_SQL = f"""
WITH sales AS (
    SELECT s_suppkey AS seller_id, s_name AS seller_name, o_orderdate, {_LINE_AMOUNT} AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
),
periods AS (
    SELECT '6_hours' AS period, * FROM sales WHERE o_orderdate >= {_NOW} - INTERVAL 6 HOURS
    UNION ALL SELECT '30_days', * FROM sales WHERE o_orderdate >= {_NOW} - INTERVAL 30 DAYS
    UNION ALL SELECT 'all', * FROM sales
)
SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY sum(amount) DESC, seller_id) AS INT) AS rank,
       seller_id, seller_name, sum(amount) AS revenue
FROM periods WHERE amount IS NOT NULL GROUP BY period, seller_id, seller_name QUALIFY rank <= 20
"""

RETURNS_AUDIT_SQL = f"""
WITH returned AS (
    SELECT l_partkey AS product_id, {_LINE_AMOUNT} AS amount FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE l_returnflag = 'R' AND o_orderdate >= {_NOW} - INTERVAL 30 DAYS
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INT) AS rank, product_id,
       count(*) AS return_count, coalesce(sum(amount), 0) AS refund_amount,
       (SELECT count(*) FROM returned) AS all_returns, (SELECT coalesce(sum(amount), 0) FROM returned) AS all_refunds
FROM returned WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 50
"""

_NEWEST_FIRST = "ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC"

CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH tabs AS (
    SELECT *, 'last_year' AS tab, 25 AS most FROM orders
    WHERE o_orderdate >= (SELECT max(o_orderdate) FROM orders) - INTERVAL 365 DAYS
    UNION ALL SELECT *, 'fulfilled', 50 FROM orders WHERE o_orderstatus IN ('F', 'P')
)
SELECT o_custkey AS customer_id, tab, CAST(row_number() OVER (PARTITION BY o_custkey, tab {_NEWEST_FIRST}) AS INT)
       AS position, o_orderkey AS order_id, o_orderstatus AS status, o_totalprice AS total_amount,
       o_orderdate AS created_at
FROM tabs WHERE o_custkey IS NOT NULL QUALIFY position <= most
"""

COUNTRY_ORDER_FEED_SQL = f"""
SELECT n_name AS country, CAST(row_number() OVER (PARTITION BY n_name {_NEWEST_FIRST}) AS INT) AS position,
       o_orderkey AS order_id, o_orderdate AS created_at, o_totalprice AS total_amount, c_name AS customer_name
FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
WHERE o_orderdate >= (SELECT max(o_orderdate) FROM orders) - INTERVAL 7 DAYS QUALIFY position <= 100
"""

CUSTOMER_ORDER_LINES_SQL = f"""
WITH latest AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY o_custkey {_NEWEST_FIRST}) AS INT) AS position
    FROM orders WHERE o_custkey IS NOT NULL QUALIFY position <= 30
)
SELECT o_custkey AS customer_id, position, o_orderkey AS order_id, l_linenumber AS line_number, p_name AS product_title,
       l_quantity AS quantity, l_extendedprice AS line_price
FROM latest LEFT JOIN lineitem ON l_orderkey = o_orderkey LEFT JOIN part ON p_partkey = l_partkey
"""
