-- Application 500017's rows of May 2025.
WITH log AS (
    SELECT f[1] AS log_date, f[2] AS app_id, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5
    FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_daily_log) WHERE len(f) = 6
)
SELECT log_date, app_id, f3, f4 FROM log WHERE starts_with(log_date, '2025-05') AND CASE WHEN regexp_full_match(app_id, '[+-]?[0-9]+') AND TRY_CAST(app_id AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(app_id AS BIGINT) END = 500017
