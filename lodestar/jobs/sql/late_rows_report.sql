-- Per feed and event day: rows, rows landing more than a day late, largest lag in seconds.
SELECT source, event_time::DATE AS event_day, count(*) AS row_count,
       count(*) FILTER (epoch_us(ingested_at) - epoch_us(event_time) > 86400000000) AS late,
       max((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6) AS max_lag_seconds
FROM vectors WHERE event_time IS NOT NULL
GROUP BY 1, 2
