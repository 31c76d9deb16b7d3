-- Step-hour totals joined with live snapshot rows.
WITH raw_split AS (
    SELECT hour_ts, file, line, string_split(line, chr(9)) AS f FROM metric_lines
), raw_fields AS (
    SELECT hour_ts, file, line, len(f) AS nf,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app_id,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cnt_text,
           length(f[2]) + length(regexp_replace(f[2], '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS name_units
    FROM raw_split
), raw_checked AS (
    SELECT *, CASE WHEN regexp_full_match(cnt_text, '[+-]?[0-9]+') AND TRY_CAST(cnt_text AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(cnt_text AS BIGINT) END AS cnt FROM raw_fields
), raw_classified AS (
    SELECT *, CASE WHEN nf <> 3 THEN 'arity'
                   WHEN name_units >= 512 THEN 'name_length'
                   WHEN cnt IS NULL THEN 'count' END AS reason
    FROM raw_checked
), raw_rows AS (
    SELECT hour_ts, app_id, content, cnt FROM raw_classified WHERE reason IS NULL
), snap_split AS (
    SELECT hour_ts, line, string_split(line, chr(9)) AS f FROM topk_state
), snap_rows AS (
    SELECT hour_ts, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content,
           CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS last_ts
    FROM snap_split WHERE len(f) = 5
), snapshot AS (
    SELECT * FROM snap_rows WHERE cnt IS NOT NULL AND last_ts IS NOT NULL
), lhs AS (
    SELECT app_id, content, CAST(sum(cnt) AS BIGINT) AS cur FROM raw_rows
    WHERE hour_ts = to_timestamp(1748822400) GROUP BY app_id, content
), rhs AS (
    SELECT app_id, content, cnt AS prev, last_ts FROM snapshot WHERE last_ts > 1748736000
)
SELECT l.app_id, l.content, l.cur, r.prev, r.last_ts FROM lhs l JOIN rhs r ON l.app_id = r.app_id AND l.content = r.content
