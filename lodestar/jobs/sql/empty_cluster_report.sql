-- Clusters that lose all members during 20-iteration runs, per usable seed file and metric.
WITH seed_lines AS (
    SELECT set_name, line_no,
           regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+') AS toks
    FROM seed_files
),
numbered AS (
    SELECT set_name, line_no, toks,
           row_number() OVER (PARTITION BY set_name ORDER BY line_no) AS rn
    FROM seed_lines
    WHERE len(toks) > 0
),
set_check AS (
    SELECT set_name,
           bool_and(list_bool_and(list_transform(toks, lambda t: regexp_full_match(t,
               '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')))) AS parse_ok,
           bool_and(len(toks) = 58) AS width_ok
    FROM numbered WHERE rn <= 10
    GROUP BY set_name
),
all_seeds AS (
    SELECT n.set_name, (n.rn - 1)::INTEGER AS cluster_id, list_transform(n.toks, lambda x: x::DOUBLE) AS c
    FROM numbered n JOIN set_check s USING (set_name)
    WHERE n.rn <= 10 AND s.parse_ok AND s.width_ok
),
pts AS MATERIALIZED (SELECT row_number() OVER () AS rid, features FROM vectors WHERE features IS NOT NULL),
all_seeds_g AS (SELECT set_name AS g, cluster_id, c FROM all_seeds),
xe_c0 AS MATERIALIZED (SELECT set_name AS g, cluster_id, c FROM all_seeds),
xe_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xe_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xe_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
xe_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xe_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_c0 AS MATERIALIZED (SELECT set_name AS g, cluster_id, c FROM all_seeds),
xm_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c0 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c1 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c2 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c3 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c4 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c5 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c6 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c7 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c8 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c9 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c10 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c11 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c12 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c13 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c14 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c15 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c16 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c17 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c18 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
xm_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN xm_c19 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
xm_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM xm_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
)
SELECT * FROM (
    SELECT s.g AS set_name, 'euclidean' AS metric, s.cluster_id, min(it.i)::INTEGER AS dropped_at
    FROM all_seeds_g s CROSS JOIN range(20) it(i)
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT g, cluster_id, 0 AS iteration FROM xe_a0
UNION ALL
SELECT DISTINCT g, cluster_id, 1 AS iteration FROM xe_a1
UNION ALL
SELECT DISTINCT g, cluster_id, 2 AS iteration FROM xe_a2
UNION ALL
SELECT DISTINCT g, cluster_id, 3 AS iteration FROM xe_a3
UNION ALL
SELECT DISTINCT g, cluster_id, 4 AS iteration FROM xe_a4
UNION ALL
SELECT DISTINCT g, cluster_id, 5 AS iteration FROM xe_a5
UNION ALL
SELECT DISTINCT g, cluster_id, 6 AS iteration FROM xe_a6
UNION ALL
SELECT DISTINCT g, cluster_id, 7 AS iteration FROM xe_a7
UNION ALL
SELECT DISTINCT g, cluster_id, 8 AS iteration FROM xe_a8
UNION ALL
SELECT DISTINCT g, cluster_id, 9 AS iteration FROM xe_a9
UNION ALL
SELECT DISTINCT g, cluster_id, 10 AS iteration FROM xe_a10
UNION ALL
SELECT DISTINCT g, cluster_id, 11 AS iteration FROM xe_a11
UNION ALL
SELECT DISTINCT g, cluster_id, 12 AS iteration FROM xe_a12
UNION ALL
SELECT DISTINCT g, cluster_id, 13 AS iteration FROM xe_a13
UNION ALL
SELECT DISTINCT g, cluster_id, 14 AS iteration FROM xe_a14
UNION ALL
SELECT DISTINCT g, cluster_id, 15 AS iteration FROM xe_a15
UNION ALL
SELECT DISTINCT g, cluster_id, 16 AS iteration FROM xe_a16
UNION ALL
SELECT DISTINCT g, cluster_id, 17 AS iteration FROM xe_a17
UNION ALL
SELECT DISTINCT g, cluster_id, 18 AS iteration FROM xe_a18
UNION ALL
SELECT DISTINCT g, cluster_id, 19 AS iteration FROM xe_a19) p WHERE p.g = s.g AND p.cluster_id = s.cluster_id AND p.iteration = it.i)
    GROUP BY s.g, s.cluster_id
)
UNION ALL
SELECT * FROM (
    SELECT s.g AS set_name, 'manhattan' AS metric, s.cluster_id, min(it.i)::INTEGER AS dropped_at
    FROM all_seeds_g s CROSS JOIN range(20) it(i)
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT g, cluster_id, 0 AS iteration FROM xm_a0
UNION ALL
SELECT DISTINCT g, cluster_id, 1 AS iteration FROM xm_a1
UNION ALL
SELECT DISTINCT g, cluster_id, 2 AS iteration FROM xm_a2
UNION ALL
SELECT DISTINCT g, cluster_id, 3 AS iteration FROM xm_a3
UNION ALL
SELECT DISTINCT g, cluster_id, 4 AS iteration FROM xm_a4
UNION ALL
SELECT DISTINCT g, cluster_id, 5 AS iteration FROM xm_a5
UNION ALL
SELECT DISTINCT g, cluster_id, 6 AS iteration FROM xm_a6
UNION ALL
SELECT DISTINCT g, cluster_id, 7 AS iteration FROM xm_a7
UNION ALL
SELECT DISTINCT g, cluster_id, 8 AS iteration FROM xm_a8
UNION ALL
SELECT DISTINCT g, cluster_id, 9 AS iteration FROM xm_a9
UNION ALL
SELECT DISTINCT g, cluster_id, 10 AS iteration FROM xm_a10
UNION ALL
SELECT DISTINCT g, cluster_id, 11 AS iteration FROM xm_a11
UNION ALL
SELECT DISTINCT g, cluster_id, 12 AS iteration FROM xm_a12
UNION ALL
SELECT DISTINCT g, cluster_id, 13 AS iteration FROM xm_a13
UNION ALL
SELECT DISTINCT g, cluster_id, 14 AS iteration FROM xm_a14
UNION ALL
SELECT DISTINCT g, cluster_id, 15 AS iteration FROM xm_a15
UNION ALL
SELECT DISTINCT g, cluster_id, 16 AS iteration FROM xm_a16
UNION ALL
SELECT DISTINCT g, cluster_id, 17 AS iteration FROM xm_a17
UNION ALL
SELECT DISTINCT g, cluster_id, 18 AS iteration FROM xm_a18
UNION ALL
SELECT DISTINCT g, cluster_id, 19 AS iteration FROM xm_a19) p WHERE p.g = s.g AND p.cluster_id = s.cluster_id AND p.iteration = it.i)
    GROUP BY s.g, s.cluster_id
)
