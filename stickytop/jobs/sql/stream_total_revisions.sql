-- A point is published when its arrival hour ends, but not before its event hour ends.
WITH points AS (
    SELECT
        date_trunc('hour', event_ts) AS window_start,
        app_id,
        metric,
        greatest(date_trunc('hour', ingest_ts), date_trunc('hour', event_ts)) + INTERVAL 1 HOUR AS published_at,
        value
    FROM metric_events
),
changes AS (
    SELECT window_start, app_id, metric, published_at, count(*) AS points, sum(value) AS total
    FROM points
    GROUP BY ALL
)
SELECT
    window_start,
    app_id,
    metric,
    published_at,
    CAST(sum(points) OVER so_far AS BIGINT) AS points,
    CAST(sum(total) OVER so_far AS BIGINT) AS total,
    CAST(row_number() OVER so_far AS INTEGER) AS revision
FROM changes
WINDOW so_far AS (PARTITION BY window_start, app_id, metric ORDER BY published_at)
