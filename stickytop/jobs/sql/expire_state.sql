-- Snapshot rows still live at 2025-06-02 00:00 UTC with a one-day time-to-live.
WITH snap_split AS (
    SELECT hour_ts, line, string_split(line, chr(9)) AS f FROM topk_state
), snap_rows AS (
    SELECT hour_ts, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content,
           CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS last_ts
    FROM snap_split WHERE len(f) = 5
), snapshot AS (
    SELECT * FROM snap_rows WHERE cnt IS NOT NULL AND last_ts IS NOT NULL
)
SELECT hour_ts, app_id, content, cnt, last_ts FROM snapshot WHERE last_ts > 1748736000
