-- Stored snapshots against the winners that the archives of the same hours give.
WITH archived AS (
    SELECT hour_ts, app_id, content, sum(cnt) AS cnt, max(last_ts) AS last_ts, max(mark) AS mark FROM (
WITH arch_split AS (
    SELECT hour_ts, string_split(line, chr(9)) AS f FROM archive_lines
), arch AS (
    SELECT hour_ts, f[1] AS app_id, f[2] AS content, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[3] AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[4] AS BIGINT) END AS last_ts, CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[5] AS BIGINT) END AS insert_ts, CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(f[6] AS BIGINT) END AS mark
    FROM arch_split WHERE len(f) = 6
)
SELECT hour_ts, app_id, content, cnt, last_ts, insert_ts, CAST(mark AS INTEGER) AS mark FROM arch
WHERE cnt IS NOT NULL AND last_ts IS NOT NULL AND insert_ts IS NOT NULL AND mark IS NOT NULL
    ) GROUP BY ALL
), stored AS (
    SELECT hour_ts, app_id, content, sum(cnt) AS cnt, max(last_ts) AS last_ts FROM (
WITH snap_split AS (
    SELECT hour_ts, line, string_split(line, chr(9)) AS f FROM (SELECT hour_ts, line FROM snapshot_lines UNION ALL SELECT hour_ts, line FROM topk_state)
), snap_rows AS (
    SELECT hour_ts, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content,
           CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS cnt, CASE WHEN regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS last_ts
    FROM snap_split WHERE len(f) = 5
), snapshot AS (
    SELECT * FROM snap_rows WHERE cnt IS NOT NULL AND last_ts IS NOT NULL
)
SELECT hour_ts, app_id, content, cnt, last_ts FROM snapshot
    ) GROUP BY ALL
), idle AS (
    SELECT hour_ts, app_id, count(*) FILTER (cnt <= 0) AS places FROM stored GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour_ts, app_id ORDER BY mark DESC, cnt DESC, content) AS place FROM archived
), expected AS (
    SELECT r.* FROM ranked r LEFT JOIN idle i ON r.hour_ts IS NOT DISTINCT FROM i.hour_ts AND r.app_id = i.app_id
    WHERE place <= 3 - coalesce(places, 0)
), winners AS (
    SELECT * FROM stored WHERE cnt > 0
), compared AS (
    SELECT coalesce(e.hour_ts, w.hour_ts) AS hour_ts, coalesce(e.app_id, w.app_id) AS app_id, e.app_id IS NOT NULL AS wins, w.app_id IS NOT NULL AS held,
           e.cnt <> w.cnt OR e.last_ts <> w.last_ts AS differs
    FROM expected e FULL JOIN winners w ON e.hour_ts IS NOT DISTINCT FROM w.hour_ts AND e.app_id = w.app_id AND e.content = w.content
    UNION ALL SELECT DISTINCT hour_ts, app_id, false, false, false FROM archived
    UNION ALL SELECT DISTINCT hour_ts, app_id, false, false, false FROM stored
), counted AS (
    SELECT hour_ts, app_id, count(*) FILTER (wins) AS expected, count(*) FILTER (held) AS stored, count(*) FILTER (wins AND NOT held) AS missing,
           count(*) FILTER (held AND NOT wins) AS extra, count(*) FILTER (wins AND held AND differs) AS changed
    FROM compared GROUP BY ALL
)
SELECT *, missing + extra + changed = 0 AS consistent FROM counted
