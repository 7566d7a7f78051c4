"""DuckDB batch queries that reproduce the final results of the streaming queries."""

_UPDATES_CTE = """
updates AS (SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTES, event_ts) AS quarter_hour FROM price_updates)"""

STREAM_WINDOW_CATEGORY_TOTALS_SQL = f"""
WITH {_UPDATES_CTE}
SELECT quarter_hour AS window_start, category, count(*) AS cnt, coalesce(sum(price), 0) AS price_sum
FROM updates GROUP BY 1, 2
"""

STREAM_PRICE_MARTS_EXACTLY_ONCE_SQL = f"""
WITH {_UPDATES_CTE}
SELECT category, count(*) AS cnt, coalesce(sum(price), 0) AS price_sum, count(DISTINCT quarter_hour) AS window_count,
       count(*) AS window_cnt, count(*) FILTER (is_latest) AS latest_products,
       coalesce(sum(price) FILTER (is_latest), 0) AS latest_price_sum
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY product_id) AS is_latest FROM updates) GROUP BY category
"""

STREAM_SLIDING_PRICE_AVERAGE_SQL = f"""
WITH {_UPDATES_CTE}
SELECT window_start, category, currency, count(*) AS cnt, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT *, quarter_hour - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM updates) GROUP BY 1, 2, 3
"""

STREAM_LATEST_PRICE_STATE_SQL = f"""
WITH {_UPDATES_CTE}
SELECT product_id, seq, price, currency, in_stock, event_ts FROM updates
QUALIFY seq = max(seq) OVER (PARTITION BY product_id)
"""

STREAM_NEWEST_OBSERVATION_UPSERT_SQL = """
SELECT *, count(*) OVER (PARTITION BY category) AS category_products,
       coalesce(sum(price) OVER (PARTITION BY category), 0) AS category_price_sum
FROM (
    SELECT product_id, event_ts, seq, price, category FROM price_updates
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_ts DESC, seq DESC) = 1
)
"""

STREAM_DAILY_CATEGORY_ROLLUP_SQL = """
SELECT CAST(captured_at AS DATE) AS day, category, count(*) AS snapshot_count, coalesce(sum(price), 0) AS price_sum
FROM price_snapshots GROUP BY 1, 2
"""

STREAM_TRANSFORM_EXACTLY_ONCE_SQL = """
SELECT DISTINCT seq, product_id, category, price, CAST(price * 100 AS BIGINT) AS price_cents FROM price_updates
"""

STREAM_REPLAY_DELIVERY_AUDIT_SQL = """
SELECT unnest(['steady', 'restarted']) AS reader, log_partition, count(DISTINCT seq) AS distinct_events,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset, CAST(0 AS BIGINT) AS missing_events,
       count(*) AS deliveries
FROM price_updates GROUP BY log_partition
"""

STREAM_USER_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS follows_pause
    FROM (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY ts) AS pauses FROM marked)
GROUP BY user_id, pauses
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_UPDATES_CTE},
delays AS (
    SELECT log_partition, greatest(0, max(epoch_us(event_ts)) OVER earlier - epoch_us(event_ts)) AS micros
    FROM updates
    WINDOW earlier AS (PARTITION BY log_partition ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT log_partition, count(*) AS event_count, count(*) FILTER (micros > 0) AS late_events,
       late_events / event_count AS late_share, count(*) FILTER (micros > 60e6) AS over_1_minute,
       count(*) FILTER (micros > 900e6) AS over_15_minutes, max(micros) // 1000 AS max_lateness_ms
FROM delays GROUP BY log_partition
"""
