-- Documents for every archived hour, by processed month.
WITH s AS (
    SELECT hour_ts, string_split(line, chr(9)) AS f FROM archive_lines 
), d AS (
    SELECT 'metric-' || strftime(make_timestamp(epoch_us(hour_ts)), '%Y%m') AS index_name, 'metric' AS doc_type, f[1] AS app_id, f[2] AS content,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[3] AS BIGINT) END AS count, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[4] AS BIGINT) END AS last_timestamp,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[5] AS BIGINT) END AS insert_timestamp, CAST(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[6] AS BIGINT) END AS INTEGER) AS mark
    FROM s WHERE len(f) = 6
)
SELECT * FROM d WHERE count IS NOT NULL AND last_timestamp IS NOT NULL AND insert_timestamp IS NOT NULL AND mark IS NOT NULL
