-- Hours at or before 2025-06-02 00:00 UTC per hourly table, with their rows.
SELECT 'metric_lines' AS table_name, hour_ts, count(*) AS row_count FROM metric_lines WHERE hour_ts <= to_timestamp(1748822400) GROUP BY hour_ts
UNION ALL
SELECT 'archive_lines' AS table_name, hour_ts, count(*) AS row_count FROM archive_lines WHERE hour_ts <= to_timestamp(1748822400) GROUP BY hour_ts
UNION ALL
SELECT 'topk_state' AS table_name, hour_ts, count(*) AS row_count FROM topk_state WHERE hour_ts <= to_timestamp(1748822400) GROUP BY hour_ts
