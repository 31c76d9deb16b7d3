-- Plain top-3 per application by the hour's totals, with no previous state.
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
), totals AS (
    SELECT app_id, content, CAST(sum(cnt) AS BIGINT) AS cnt FROM raw_rows
    WHERE hour_ts = to_timestamp(1748822400) GROUP BY app_id, content
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY cnt DESC, content ASC) AS rank FROM totals
)
SELECT app_id, content, cnt, CAST(1748822400 AS BIGINT) AS last_ts, CAST(1748822400 AS BIGINT) AS update_ts FROM ranked WHERE rank <= 3
