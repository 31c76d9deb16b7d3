-- Share of the step hour's positive volume carried by each application's winners.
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
), hour_totals AS (
    SELECT app_id, content, CAST(sum(cnt) AS BIGINT) AS cur FROM raw_rows
    WHERE hour_ts = to_timestamp(1748822400) GROUP BY app_id, content
), incumbents AS (
    SELECT app_id, content, CAST(sum(cnt) AS BIGINT) AS prev, max(last_ts) AS last_ts
    FROM snapshot WHERE last_ts > 1748736000 GROUP BY app_id, content
), merged AS (
    SELECT coalesce(r.app_id, s.app_id) AS app_id, coalesce(r.content, s.content) AS content,
           coalesce(r.cur, 0) AS cur, coalesce(s.prev, 0) AS prev,
           CASE WHEN coalesce(r.cur, 0) <> 0 THEN r.cur ELSE coalesce(s.prev, 0) END AS cnt,
           CAST(CASE WHEN r.app_id IS NOT NULL THEN 1748822400 ELSE s.last_ts END AS BIGINT) AS last_ts,
           CAST(CASE WHEN s.app_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS mark
    FROM hour_totals r FULL OUTER JOIN incumbents s ON r.app_id = s.app_id AND r.content = s.content
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY mark DESC, cnt DESC, content ASC) AS rank
    FROM merged
), winners AS (
    SELECT * FROM ranked WHERE rank <= 3
), vol AS (
    SELECT app_id, CAST(sum(greatest(cur, 0)) AS BIGINT) AS volume FROM hour_totals GROUP BY app_id
), seen AS (
    SELECT t.app_id, count(*) AS winners_seen, CAST(sum(greatest(t.cur, 0)) AS BIGINT) AS covered
    FROM hour_totals t JOIN winners w ON t.app_id = w.app_id AND t.content = w.content GROUP BY t.app_id
), cnt AS (
    SELECT app_id, count(*) AS winners FROM winners GROUP BY app_id
), a AS (
    SELECT coalesce(c.app_id, v.app_id) AS app_id, coalesce(winners, 0) AS winners, coalesce(volume, 0) AS volume
    FROM cnt c FULL OUTER JOIN vol v ON c.app_id = v.app_id
)
SELECT a.app_id, CAST(a.winners AS BIGINT) AS winners, CAST(coalesce(s.winners_seen, 0) AS BIGINT) AS winners_seen,
       CAST(a.volume AS BIGINT) AS volume, CAST(coalesce(s.covered, 0) AS BIGINT) AS covered,
       CASE WHEN a.volume > 0 THEN coalesce(s.covered, 0) / a.volume END AS coverage
FROM a LEFT JOIN seen s ON a.app_id = s.app_id
