-- Each event once: the earliest-received copy, the most complete one on a tie.
SELECT event_id, app_id, metric, value, event_ts, ingest_ts, host FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingest_ts, event_ts NULLS LAST, app_id NULLS LAST, metric NULLS LAST, value NULLS LAST, host NULLS LAST
    ) AS rn
    FROM metric_events
) WHERE rn = 1
