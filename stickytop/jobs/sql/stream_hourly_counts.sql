-- Hourly event-time totals per application and metric, every delivery counted.
SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 3600) * 3600 + 3600) AS window_end,
       app_id, metric, count(*) AS points, CAST(sum(value) AS BIGINT) AS total
FROM metric_events GROUP BY ALL
