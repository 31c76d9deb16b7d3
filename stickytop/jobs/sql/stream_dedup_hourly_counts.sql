-- Hourly event-time totals counting each event_id once.
WITH d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS rn FROM metric_events) WHERE rn = 1
)
SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 3600) * 3600 + 3600) AS window_end,
       app_id, metric, count(*) AS points, CAST(sum(value) AS BIGINT) AS total
FROM d GROUP BY ALL
