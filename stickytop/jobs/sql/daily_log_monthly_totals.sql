-- Monthly rows and f3 totals per numeric application.
WITH log AS (
    SELECT f[1] AS log_date, f[2] AS app_id, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5
    FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_daily_log) WHERE len(f) = 6
), n AS (
    SELECT CASE WHEN regexp_full_match(app_id, '[+-]?[0-9]+') AND TRY_CAST(app_id AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(app_id AS BIGINT) END AS app_num, substr(log_date, 1, 7) AS month,
           CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS f3n FROM log
)
SELECT app_num, month, count(*) AS lines, CAST(sum(f3n) AS BIGINT) AS f3_total FROM n
WHERE app_num IS NOT NULL AND f3n IS NOT NULL GROUP BY ALL
