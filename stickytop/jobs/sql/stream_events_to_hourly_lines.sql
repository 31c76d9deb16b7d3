-- Every delivered point as a raw line in its arrival hour.
SELECT to_timestamp(floor(epoch(ingest_ts) / 3600) * 3600) AS hour_ts,
       app_id || chr(9) || coalesce(metric, '') || chr(9) || coalesce(CAST(value AS VARCHAR), '') AS line
FROM metric_events
