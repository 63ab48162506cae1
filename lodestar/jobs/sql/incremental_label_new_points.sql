-- Rows landed from 2026-06-01 labelled with the saved run's last costed centroids (null when none joins).
WITH last_it AS (
    SELECT max(iteration) AS it FROM run_files WHERE run_name = 'adhoc-l2-spread' AND kind = 'cost'
),
model AS (
    SELECT (line_no - 1)::INTEGER AS cluster_id, list_transform(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+'), lambda x: x::DOUBLE) AS c
    FROM run_files WHERE run_name = 'adhoc-l2-spread' AND kind = 'cent' AND iteration = (SELECT it FROM last_it)
),
pts AS (
    SELECT row_number() OVER () AS rid, point_id, ingested_at, features FROM vectors
    WHERE ingested_at >= TIMESTAMP '2026-06-01 00:00:00'
),
best AS (
    SELECT rid, cluster_id, distance FROM (
        SELECT p.rid, m.cluster_id, sqrt(list_reduce(list_transform(list_zip(p.features, m.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, m.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, m.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN model m
        WHERE p.features IS NOT NULL AND isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, m.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
)
SELECT p.point_id, p.ingested_at, b.cluster_id, b.distance FROM pts p LEFT JOIN best b USING (rid)
