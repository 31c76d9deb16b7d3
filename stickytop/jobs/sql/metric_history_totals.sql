-- Monthly totals per metric from stored documents and archive lines, reloads counted once.
WITH documents AS (
SELECT doc_id, index_name, doc_type, CASE WHEN json_type(source, '$.appId') = 'VARCHAR' THEN json_extract_string(source, '$.appId') END AS app_id, CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN json_extract_string(source, '$.content') END AS content, CASE WHEN json_type(source, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.count') AS BIGINT) WHEN json_type(source, '$.count') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.count') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.count') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.count') AS DOUBLE) AS BIGINT) END AS count, CASE WHEN json_type(source, '$.lastTimestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.lastTimestamp') AS BIGINT) WHEN json_type(source, '$.lastTimestamp') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.lastTimestamp') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.lastTimestamp') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.lastTimestamp') AS DOUBLE) AS BIGINT) END AS last_ts, CASE WHEN json_type(source, '$.insertTimestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.insertTimestamp') AS BIGINT) WHEN json_type(source, '$.insertTimestamp') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.insertTimestamp') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.insertTimestamp') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.insertTimestamp') AS DOUBLE) AS BIGINT) END AS insert_ts, CAST(CASE WHEN json_type(source, '$.mark') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.mark') AS BIGINT) WHEN json_type(source, '$.mark') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.mark') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.mark') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.mark') AS DOUBLE) AS BIGINT) END AS INTEGER) AS mark
FROM (SELECT doc_id, index_name, doc_type, CASE WHEN json_valid(source) THEN source END AS source FROM index_docs)
), archive AS (
WITH arch_split AS (
    SELECT hour_ts, string_split(line, chr(9)) AS f FROM archive_lines
), arch AS (
    SELECT hour_ts, f[1] AS app_id, f[2] AS content, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[3] AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[4] AS BIGINT) END AS last_ts, CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[5] AS BIGINT) END AS insert_ts, CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[6] AS BIGINT) END AS mark
    FROM arch_split WHERE len(f) = 6
)
SELECT hour_ts, app_id, content, cnt, last_ts, insert_ts, CAST(mark AS INTEGER) AS mark FROM arch
WHERE cnt IS NOT NULL AND last_ts IS NOT NULL AND insert_ts IS NOT NULL AND mark IS NOT NULL
), complete AS (
    SELECT app_id, content, count, last_ts, insert_ts, mark FROM documents
    WHERE app_id IS NOT NULL AND content IS NOT NULL AND count IS NOT NULL AND mark IS NOT NULL
      AND last_ts BETWEEN -2147483648 AND 2147483647 AND insert_ts BETWEEN -2147483648 AND 2147483647
    UNION SELECT app_id, content, cnt, last_ts, insert_ts, mark FROM archive
)
SELECT strftime(make_timestamp(insert_ts * 1000000), '%Y%m') AS month, app_id, content, count(DISTINCT insert_ts) AS hours,
       CAST(sum(count) AS BIGINT) AS total, max(count) AS peak
FROM complete WHERE last_ts >= insert_ts GROUP BY ALL
