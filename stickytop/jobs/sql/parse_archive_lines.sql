-- Typed rows of the hourly archive files; numbers are not trimmed.
WITH arch_split AS (
    SELECT hour_ts, string_split(line, chr(9)) AS f FROM archive_lines
), arch AS (
    SELECT hour_ts, f[1] AS app_id, f[2] AS content, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[3] AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[4] AS BIGINT) END AS last_ts, CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[5] AS BIGINT) END AS insert_ts, CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[6] AS BIGINT) END AS mark
    FROM arch_split WHERE len(f) = 6
)
SELECT hour_ts, app_id, content, cnt, last_ts, insert_ts, CAST(mark AS INTEGER) AS mark FROM arch
WHERE cnt IS NOT NULL AND last_ts IS NOT NULL AND insert_ts IS NOT NULL AND mark IS NOT NULL
