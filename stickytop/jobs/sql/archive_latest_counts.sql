-- Latest archived count per application and metric.
WITH s AS (
    SELECT string_split(line, chr(9)) AS f FROM archive_lines
), a AS (
    SELECT f[1] AS app_id, f[2] AS content, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[3] AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[4] AS BIGINT) END AS last_ts, CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[5] AS BIGINT) END AS insert_ts, CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[6] AS BIGINT) END AS mark FROM s WHERE len(f) = 6
), v AS (
    SELECT * FROM a WHERE cnt IS NOT NULL AND last_ts IS NOT NULL AND insert_ts IS NOT NULL AND mark IS NOT NULL
), m AS (
    SELECT *, max(insert_ts) OVER (PARTITION BY app_id, content) AS mx FROM v
)
SELECT app_id, content, CAST(sum(cnt) AS BIGINT) AS cnt, max(last_ts) AS last_ts, max(insert_ts) AS insert_ts, CAST(max(mark) AS INTEGER) AS mark
FROM m WHERE insert_ts = mx GROUP BY app_id, content
