-- One document per archive row, in the month of its hour, with the number of loads.
WITH parsed AS (
SELECT doc_id, index_name, doc_type, CASE WHEN json_type(source, '$.appId') = 'VARCHAR' THEN json_extract_string(source, '$.appId') END AS app_id, CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN json_extract_string(source, '$.content') END AS content, CASE WHEN json_type(source, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.count') AS BIGINT) WHEN json_type(source, '$.count') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.count') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.count') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.count') AS DOUBLE) AS BIGINT) END AS count, CASE WHEN json_type(source, '$.lastTimestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.lastTimestamp') AS BIGINT) WHEN json_type(source, '$.lastTimestamp') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.lastTimestamp') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.lastTimestamp') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.lastTimestamp') AS DOUBLE) AS BIGINT) END AS last_ts, CASE WHEN json_type(source, '$.insertTimestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.insertTimestamp') AS BIGINT) WHEN json_type(source, '$.insertTimestamp') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.insertTimestamp') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.insertTimestamp') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.insertTimestamp') AS DOUBLE) AS BIGINT) END AS insert_ts, CAST(CASE WHEN json_type(source, '$.mark') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(source, '$.mark') AS BIGINT) WHEN json_type(source, '$.mark') = 'DOUBLE' AND TRY_CAST(json_extract(source, '$.mark') AS DOUBLE) = floor(TRY_CAST(json_extract(source, '$.mark') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(json_extract(source, '$.mark') AS DOUBLE) AS BIGINT) END AS INTEGER) AS mark
FROM (SELECT doc_id, index_name, doc_type, CASE WHEN json_valid(source) THEN source END AS source FROM index_docs)
)
SELECT 'metric-' || strftime(to_timestamp(insert_ts) AT TIME ZONE 'UTC', '%Y%m') AS index_name, doc_type,
       app_id, content, count, last_ts, insert_ts, mark, count(*) AS copies
FROM parsed
WHERE app_id IS NOT NULL AND content IS NOT NULL AND count IS NOT NULL AND mark IS NOT NULL
  AND last_ts BETWEEN -2147483648 AND 2147483647 AND insert_ts BETWEEN -2147483648 AND 2147483647
GROUP BY ALL
