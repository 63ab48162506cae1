-- Latest delivery per point_id.
SELECT point_id, source, features, event_time, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) AS rn FROM vectors
) WHERE rn = 1
