-- Six-field daily log rows after trailing tabs are removed.
WITH s AS (
    SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_daily_log
)
SELECT f[1] AS log_date, f[2] AS app_id, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5 FROM s WHERE len(f) = 6
