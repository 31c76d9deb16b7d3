-- Stream deliveries against validated raw lines per arrival hour and application.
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
), ev AS (
    SELECT to_timestamp(floor(epoch(ingest_ts) / 3600) * 3600) AS hour_ts, app_id, count(*) AS event_points, CAST(coalesce(sum(value), 0) AS BIGINT) AS event_total
    FROM metric_events GROUP BY ALL
), ln AS (
    SELECT hour_ts, app_id, count(*) AS line_rows, CAST(sum(cnt) AS BIGINT) AS line_total FROM raw_rows GROUP BY ALL
)
SELECT coalesce(ev.hour_ts, ln.hour_ts) AS hour_ts, coalesce(ev.app_id, ln.app_id) AS app_id,
       coalesce(event_points, 0) AS event_points, coalesce(event_total, 0) AS event_total,
       coalesce(line_rows, 0) AS line_rows, coalesce(line_total, 0) AS line_total
FROM ev FULL OUTER JOIN ln ON ev.hour_ts = ln.hour_ts AND ev.app_id = ln.app_id
