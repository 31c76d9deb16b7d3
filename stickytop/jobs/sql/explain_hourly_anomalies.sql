-- The three names behind each abnormal application-hour.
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
), hours AS (
    SELECT unnest(generate_series(1748822400, 1750028400, 3600)) AS h
), apps AS (
    SELECT DISTINCT app_id FROM raw_rows WHERE epoch(hour_ts) BETWEEN 1748822400 AND 1750028400
), sparse AS (
    SELECT app_id, CAST(epoch(hour_ts) AS BIGINT) AS h, sum(cnt) AS total FROM raw_rows
    WHERE epoch(hour_ts) BETWEEN 1748822400 AND 1750028400 GROUP BY ALL
), dense AS (
    SELECT a.app_id, hours.h, CAST(coalesce(s.total, 0) AS BIGINT) AS total
    FROM apps a CROSS JOIN hours LEFT JOIN sparse s ON s.app_id = a.app_id AND s.h = hours.h
), st AS (
    SELECT app_id, h, total,
           avg(total) OVER w AS mean, stddev_pop(total) OVER w AS std
    FROM dense WINDOW w AS (PARTITION BY app_id ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), abnormal AS (
    SELECT app_id, h, total - mean AS departure FROM st
    WHERE h >= 1748908800 AND std > 0 AND abs(total - mean) > 3 * std
), named AS (
    SELECT app_id, content, CAST(epoch(hour_ts) AS BIGINT) AS h, sum(cnt) AS cnt FROM raw_rows GROUP BY ALL
), moved AS (
    SELECT a.app_id, a.h, a.departure, n.content,
           CAST(coalesce(sum(n.cnt) FILTER (n.h = a.h), 0) AS BIGINT) AS metric_total,
           CAST(coalesce(sum(n.cnt) FILTER (n.h < a.h), 0) AS BIGINT) AS before
    FROM abnormal a JOIN named n ON n.app_id = a.app_id AND n.h BETWEEN a.h - 86400 AND a.h
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, h ORDER BY abs(24 * metric_total - before) DESC, content) AS rank
    FROM moved WHERE (24 * metric_total - before) * sign(departure) > 0
)
SELECT app_id, to_timestamp(h) AS hour_ts, content, metric_total, before / 24 AS metric_mean,
       (metric_total - before / 24) / departure AS share, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3
