-- Late arrivals per event hour.
WITH e AS (
    SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS event_hour, epoch(ingest_ts) - (floor(epoch(event_ts) / 3600) * 3600 + 3600) AS late_s FROM metric_events
)
SELECT event_hour, count(*) AS points, count(*) FILTER (WHERE late_s >= 0) AS late,
       count(*) FILTER (WHERE late_s >= 86400) AS late_1d, CAST(floor(max(late_s) FILTER (WHERE late_s >= 0)) AS BIGINT) AS max_late_s
FROM e GROUP BY event_hour
