"""DuckDB reference SQL for the text processing queries."""

from priceloom.functions.sql import WHITE_SPACE

ACCESS_LOG_REPORT_SQL = r"""
WITH parsed AS (
    SELECT unnest(regexp_extract(
        line, '^(\d+\.\d+\.\d+\.\d+) - - \[[^\]"]+\] "([^ "]+) ([^ "]+) HTTP/1\.1"'
              || ' (\d{3}) \d+ "-" "[^"]*" (\d+(?:\.\d+)?)$',
        ['ip', 'method', 'path', 'status', 'duration']))
    FROM landing_lines WHERE file_name LIKE '%.log'
),
requests AS (SELECT *, CAST(duration AS DOUBLE) AS ms FROM parsed WHERE ip <> ''),
figures AS (
    SELECT (SELECT count(*) FROM parsed) AS total_lines, (SELECT count(*) FROM parsed WHERE ip = '') AS malformed_lines,
           count(DISTINCT ip) AS unique_ips, avg(CAST(status LIKE '5%' AS INT)) AS error_rate_5xx, avg(ms) AS mean_ms,
           max(ms) AS max_ms, list(ms ORDER BY ms)[1 + (50 * (count(*) - 1) + 50) // 100] AS p50_ms,
           list(ms ORDER BY ms)[1 + (95 * (count(*) - 1) + 50) // 100] AS p95_ms,
           list(ms ORDER BY ms)[1 + (99 * (count(*) - 1) + 50) // 100] AS p99_ms
    FROM requests
)
SELECT metric, '' AS label, value, CAST(NULL AS BIGINT) AS path_rank
FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS DOUBLE), 0) FROM figures) ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT 'status_class', status[1] || 'xx', count(*), NULL FROM requests GROUP BY 2
UNION ALL SELECT 'status_5xx', status, count(*), NULL FROM requests WHERE status LIKE '5%' GROUP BY 2
UNION ALL SELECT 'method', method, count(*), NULL FROM requests GROUP BY 2
UNION ALL SELECT 'path', path, count(*), row_number() OVER (ORDER BY count(*) DESC, path) FROM requests GROUP BY 2
"""

TEXT_FILE_PATTERN_CENSUS_SQL = """
SELECT CASE WHEN contains(file_name, '.') THEN split_part(file_name, '.', -1) ELSE '' END AS extension,
       count(DISTINCT file_name) AS file_count, count(*) AS line_count, CAST(sum(hits) AS BIGINT) AS match_count,
       count(*) FILTER (hits > 0) AS matching_lines
FROM (SELECT *, len(string_split(line, 'price')) - len(string_split(line, 'price_usd')) AS hits FROM landing_lines)
GROUP BY 1
"""


def build_secret_scan_sql(relation: str) -> str:
    return f"""
WITH texts AS (FROM {relation}),
found AS (
    SELECT doc_id, 'assigned_secret' AS secret_type, unnest(regexp_extract_all(
        text, '(?i:token|secret|password|api_key) *[=:] *"([^{WHITE_SPACE}"]{{16,}})"', 1)) AS value
    FROM texts
    UNION ALL
    FROM (SELECT doc_id, 'cloud_access_key', unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word FROM texts)
    WHERE regexp_full_match(word, 'AKIA[A-Z0-9]{{16}}')
    UNION ALL
    SELECT doc_id, 'url_password',
           unnest(regexp_extract_all(text, '://[^{WHITE_SPACE}:/@]+:([^{WHITE_SPACE}:/@]+)@', 1))
    FROM texts
    UNION ALL
    SELECT doc_id, 'private_key', unnest(regexp_extract_all(text, '-----BEGIN ([A-Z]+ )?PRIVATE KEY-----')) FROM texts
)
SELECT *, count(*) AS occurrences FROM found WHERE NOT regexp_matches(value, '(?i)example|changeme|xxxx') GROUP BY ALL
"""


SECRET_SCAN_SQL = build_secret_scan_sql("documents")

_FILE_VERSIONS_SUBQUERY = (
    "(SELECT struct_pack(repo_id, path, version) AS doc_id, text FROM file_versions)"
)

SECRET_HISTORY_SCAN_SQL = f"""
SELECT repo_id, path, secret_type, value, min(version) AS first_version, max(version) AS last_version,
       max(version) = max(newest) AS is_current
FROM (SELECT doc_id.*, secret_type, value FROM ({build_secret_scan_sql(_FILE_VERSIONS_SUBQUERY)}))
JOIN (SELECT repo_id, path, max(version) AS newest FROM file_versions GROUP BY ALL) USING (repo_id, path)
GROUP BY ALL
"""
