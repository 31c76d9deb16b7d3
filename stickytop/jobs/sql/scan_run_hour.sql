-- Raw lines of the input hour of a run started 2025-06-02 05:10 UTC.
SELECT hour_ts, file, line FROM metric_lines WHERE hour_ts = to_timestamp(1748836800)
