-- Rows of application 500017 in every table, and the rows of others.
WITH ids AS (
    SELECT 'metric_events' AS table_name, app_id AS id FROM metric_events
    UNION ALL SELECT 'metric_lines', string_split(line, chr(9))[1] FROM metric_lines
    UNION ALL SELECT 'topk_state', string_split(line, chr(9))[1] FROM topk_state
    UNION ALL SELECT 'snapshot_lines', string_split(line, chr(9))[1] FROM snapshot_lines
    UNION ALL SELECT 'archive_lines', string_split(line, chr(9))[1] FROM archive_lines
    UNION ALL SELECT 'index_docs', CASE WHEN json_valid(source) AND json_type(source, '$.appId') = 'VARCHAR' THEN json_extract_string(source, '$.appId') END FROM index_docs
    UNION ALL SELECT 'app_daily_log', regexp_replace(regexp_replace(string_split(line, chr(9))[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\+?0*', '') FROM app_daily_log
), owned AS (
    SELECT table_name, coalesce(regexp_replace(id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '500017', false) AS gone FROM ids
)
SELECT table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept FROM owned GROUP BY table_name
