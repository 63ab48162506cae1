-- Cost curve of every valid fresh run request whose seeds parse and are 58 wide.
WITH reqs AS (
    SELECT DISTINCT run_id, lower(trim(metric)) AS metric, seed_set, coalesce(k, 10) AS k,
           coalesce(iterations, 20) AS iterations, resume_run, resume_after
    FROM run_requests
),
lines AS (
    SELECT set_name, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+') AS toks FROM seed_files
),
numbered AS (
    SELECT set_name, toks, row_number() OVER (PARTITION BY set_name ORDER BY line_no) AS rn
    FROM lines WHERE len(toks) > 0
),
fresh AS (
    SELECT * FROM reqs
    WHERE resume_run IS NULL AND metric IN ('euclidean', 'manhattan') AND k >= 1 AND iterations >= 1
      AND seed_set IN (SELECT set_name FROM seed_files)
),
used AS (SELECT f.run_id, f.metric, n.rn, n.toks FROM fresh f JOIN numbered n ON n.set_name = f.seed_set AND n.rn <= f.k),
ok_runs AS (
    SELECT run_id FROM used GROUP BY run_id
    HAVING bool_and(list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')))) AND bool_and(len(toks) = 58)
),
seeds AS (
    SELECT u.run_id AS g, u.metric, (u.rn - 1)::INTEGER AS cluster_id, list_transform(u.toks, lambda x: x::DOUBLE) AS c
    FROM used u JOIN ok_runs USING (run_id)
),
pts AS MATERIALIZED (SELECT row_number() OVER () AS rid, features FROM vectors WHERE features IS NOT NULL),
ge_c0 AS MATERIALIZED (SELECT g, cluster_id, c FROM seeds WHERE metric = 'euclidean'),
ge_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ge_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ge_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ge_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ge_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_c0 AS MATERIALIZED (SELECT g, cluster_id, c FROM seeds WHERE metric = 'manhattan'),
gm_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c0 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c1 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c2 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c3 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c4 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c5 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c6 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c7 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c8 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c9 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c10 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c11 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c12 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c13 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c14 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c15 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c16 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c17 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c18 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
gm_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN gm_c19 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
gm_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM gm_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
curves AS (
    SELECT c.g, c.iteration, c.cost, k.clusters FROM (SELECT g, 0 AS iteration, sum(distance * distance) AS cost FROM ge_a0 GROUP BY g
UNION ALL
SELECT g, 1 AS iteration, sum(distance * distance) AS cost FROM ge_a1 GROUP BY g
UNION ALL
SELECT g, 2 AS iteration, sum(distance * distance) AS cost FROM ge_a2 GROUP BY g
UNION ALL
SELECT g, 3 AS iteration, sum(distance * distance) AS cost FROM ge_a3 GROUP BY g
UNION ALL
SELECT g, 4 AS iteration, sum(distance * distance) AS cost FROM ge_a4 GROUP BY g
UNION ALL
SELECT g, 5 AS iteration, sum(distance * distance) AS cost FROM ge_a5 GROUP BY g
UNION ALL
SELECT g, 6 AS iteration, sum(distance * distance) AS cost FROM ge_a6 GROUP BY g
UNION ALL
SELECT g, 7 AS iteration, sum(distance * distance) AS cost FROM ge_a7 GROUP BY g
UNION ALL
SELECT g, 8 AS iteration, sum(distance * distance) AS cost FROM ge_a8 GROUP BY g
UNION ALL
SELECT g, 9 AS iteration, sum(distance * distance) AS cost FROM ge_a9 GROUP BY g
UNION ALL
SELECT g, 10 AS iteration, sum(distance * distance) AS cost FROM ge_a10 GROUP BY g
UNION ALL
SELECT g, 11 AS iteration, sum(distance * distance) AS cost FROM ge_a11 GROUP BY g
UNION ALL
SELECT g, 12 AS iteration, sum(distance * distance) AS cost FROM ge_a12 GROUP BY g
UNION ALL
SELECT g, 13 AS iteration, sum(distance * distance) AS cost FROM ge_a13 GROUP BY g
UNION ALL
SELECT g, 14 AS iteration, sum(distance * distance) AS cost FROM ge_a14 GROUP BY g
UNION ALL
SELECT g, 15 AS iteration, sum(distance * distance) AS cost FROM ge_a15 GROUP BY g
UNION ALL
SELECT g, 16 AS iteration, sum(distance * distance) AS cost FROM ge_a16 GROUP BY g
UNION ALL
SELECT g, 17 AS iteration, sum(distance * distance) AS cost FROM ge_a17 GROUP BY g
UNION ALL
SELECT g, 18 AS iteration, sum(distance * distance) AS cost FROM ge_a18 GROUP BY g
UNION ALL
SELECT g, 19 AS iteration, sum(distance * distance) AS cost FROM ge_a19 GROUP BY g) c JOIN (SELECT g, 0 AS iteration, count(*) AS clusters FROM ge_c0 GROUP BY g
UNION ALL
SELECT g, 1 AS iteration, count(*) AS clusters FROM ge_c1 GROUP BY g
UNION ALL
SELECT g, 2 AS iteration, count(*) AS clusters FROM ge_c2 GROUP BY g
UNION ALL
SELECT g, 3 AS iteration, count(*) AS clusters FROM ge_c3 GROUP BY g
UNION ALL
SELECT g, 4 AS iteration, count(*) AS clusters FROM ge_c4 GROUP BY g
UNION ALL
SELECT g, 5 AS iteration, count(*) AS clusters FROM ge_c5 GROUP BY g
UNION ALL
SELECT g, 6 AS iteration, count(*) AS clusters FROM ge_c6 GROUP BY g
UNION ALL
SELECT g, 7 AS iteration, count(*) AS clusters FROM ge_c7 GROUP BY g
UNION ALL
SELECT g, 8 AS iteration, count(*) AS clusters FROM ge_c8 GROUP BY g
UNION ALL
SELECT g, 9 AS iteration, count(*) AS clusters FROM ge_c9 GROUP BY g
UNION ALL
SELECT g, 10 AS iteration, count(*) AS clusters FROM ge_c10 GROUP BY g
UNION ALL
SELECT g, 11 AS iteration, count(*) AS clusters FROM ge_c11 GROUP BY g
UNION ALL
SELECT g, 12 AS iteration, count(*) AS clusters FROM ge_c12 GROUP BY g
UNION ALL
SELECT g, 13 AS iteration, count(*) AS clusters FROM ge_c13 GROUP BY g
UNION ALL
SELECT g, 14 AS iteration, count(*) AS clusters FROM ge_c14 GROUP BY g
UNION ALL
SELECT g, 15 AS iteration, count(*) AS clusters FROM ge_c15 GROUP BY g
UNION ALL
SELECT g, 16 AS iteration, count(*) AS clusters FROM ge_c16 GROUP BY g
UNION ALL
SELECT g, 17 AS iteration, count(*) AS clusters FROM ge_c17 GROUP BY g
UNION ALL
SELECT g, 18 AS iteration, count(*) AS clusters FROM ge_c18 GROUP BY g
UNION ALL
SELECT g, 19 AS iteration, count(*) AS clusters FROM ge_c19 GROUP BY g) k USING (g, iteration)
    UNION ALL
    SELECT c.g, c.iteration, c.cost, k.clusters FROM (SELECT g, 0 AS iteration, sum(distance) AS cost FROM gm_a0 GROUP BY g
UNION ALL
SELECT g, 1 AS iteration, sum(distance) AS cost FROM gm_a1 GROUP BY g
UNION ALL
SELECT g, 2 AS iteration, sum(distance) AS cost FROM gm_a2 GROUP BY g
UNION ALL
SELECT g, 3 AS iteration, sum(distance) AS cost FROM gm_a3 GROUP BY g
UNION ALL
SELECT g, 4 AS iteration, sum(distance) AS cost FROM gm_a4 GROUP BY g
UNION ALL
SELECT g, 5 AS iteration, sum(distance) AS cost FROM gm_a5 GROUP BY g
UNION ALL
SELECT g, 6 AS iteration, sum(distance) AS cost FROM gm_a6 GROUP BY g
UNION ALL
SELECT g, 7 AS iteration, sum(distance) AS cost FROM gm_a7 GROUP BY g
UNION ALL
SELECT g, 8 AS iteration, sum(distance) AS cost FROM gm_a8 GROUP BY g
UNION ALL
SELECT g, 9 AS iteration, sum(distance) AS cost FROM gm_a9 GROUP BY g
UNION ALL
SELECT g, 10 AS iteration, sum(distance) AS cost FROM gm_a10 GROUP BY g
UNION ALL
SELECT g, 11 AS iteration, sum(distance) AS cost FROM gm_a11 GROUP BY g
UNION ALL
SELECT g, 12 AS iteration, sum(distance) AS cost FROM gm_a12 GROUP BY g
UNION ALL
SELECT g, 13 AS iteration, sum(distance) AS cost FROM gm_a13 GROUP BY g
UNION ALL
SELECT g, 14 AS iteration, sum(distance) AS cost FROM gm_a14 GROUP BY g
UNION ALL
SELECT g, 15 AS iteration, sum(distance) AS cost FROM gm_a15 GROUP BY g
UNION ALL
SELECT g, 16 AS iteration, sum(distance) AS cost FROM gm_a16 GROUP BY g
UNION ALL
SELECT g, 17 AS iteration, sum(distance) AS cost FROM gm_a17 GROUP BY g
UNION ALL
SELECT g, 18 AS iteration, sum(distance) AS cost FROM gm_a18 GROUP BY g
UNION ALL
SELECT g, 19 AS iteration, sum(distance) AS cost FROM gm_a19 GROUP BY g) c JOIN (SELECT g, 0 AS iteration, count(*) AS clusters FROM gm_c0 GROUP BY g
UNION ALL
SELECT g, 1 AS iteration, count(*) AS clusters FROM gm_c1 GROUP BY g
UNION ALL
SELECT g, 2 AS iteration, count(*) AS clusters FROM gm_c2 GROUP BY g
UNION ALL
SELECT g, 3 AS iteration, count(*) AS clusters FROM gm_c3 GROUP BY g
UNION ALL
SELECT g, 4 AS iteration, count(*) AS clusters FROM gm_c4 GROUP BY g
UNION ALL
SELECT g, 5 AS iteration, count(*) AS clusters FROM gm_c5 GROUP BY g
UNION ALL
SELECT g, 6 AS iteration, count(*) AS clusters FROM gm_c6 GROUP BY g
UNION ALL
SELECT g, 7 AS iteration, count(*) AS clusters FROM gm_c7 GROUP BY g
UNION ALL
SELECT g, 8 AS iteration, count(*) AS clusters FROM gm_c8 GROUP BY g
UNION ALL
SELECT g, 9 AS iteration, count(*) AS clusters FROM gm_c9 GROUP BY g
UNION ALL
SELECT g, 10 AS iteration, count(*) AS clusters FROM gm_c10 GROUP BY g
UNION ALL
SELECT g, 11 AS iteration, count(*) AS clusters FROM gm_c11 GROUP BY g
UNION ALL
SELECT g, 12 AS iteration, count(*) AS clusters FROM gm_c12 GROUP BY g
UNION ALL
SELECT g, 13 AS iteration, count(*) AS clusters FROM gm_c13 GROUP BY g
UNION ALL
SELECT g, 14 AS iteration, count(*) AS clusters FROM gm_c14 GROUP BY g
UNION ALL
SELECT g, 15 AS iteration, count(*) AS clusters FROM gm_c15 GROUP BY g
UNION ALL
SELECT g, 16 AS iteration, count(*) AS clusters FROM gm_c16 GROUP BY g
UNION ALL
SELECT g, 17 AS iteration, count(*) AS clusters FROM gm_c17 GROUP BY g
UNION ALL
SELECT g, 18 AS iteration, count(*) AS clusters FROM gm_c18 GROUP BY g
UNION ALL
SELECT g, 19 AS iteration, count(*) AS clusters FROM gm_c19 GROUP BY g) k USING (g, iteration)
)
SELECT c.g AS run_id, c.iteration::INTEGER AS iteration, c.cost, c.clusters::INTEGER AS clusters
FROM curves c JOIN fresh f ON f.run_id = c.g WHERE c.iteration < f.iterations
