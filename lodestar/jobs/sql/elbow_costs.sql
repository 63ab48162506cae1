-- Final cost of 20-iteration runs from the first k seeds of 'spread', k = 2..10, both metrics.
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
ee_c0 AS MATERIALIZED (SELECT k.k AS g, s.cluster_id, s.c FROM all_seeds s CROSS JOIN range(2, 11) k(k) WHERE s.set_name = 'spread' AND s.cluster_id < k.k),
ee_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
ee_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ee_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ee_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_c0 AS MATERIALIZED (SELECT k.k AS g, s.cluster_id, s.c FROM all_seeds s CROSS JOIN range(2, 11) k(k) WHERE s.set_name = 'spread' AND s.cluster_id < k.k),
em_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c0 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c1 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c2 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c3 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c4 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c5 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c6 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c7 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c8 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c9 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c10 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c11 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c12 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c13 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c14 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c15 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c16 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c17 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c18 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
em_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c19 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
em_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM em_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
se AS (
    SELECT g, sum(distance * distance) AS final_cost FROM (
        SELECT c.g, p.rid, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ee_c20 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1 GROUP BY g
),
sm AS (
    SELECT g, sum(distance) AS final_cost FROM (
        SELECT c.g, p.rid, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN em_c20 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1 GROUP BY g
)
SELECT 'euclidean' AS metric, s.g::INTEGER AS k, s.final_cost, (SELECT count(*) FROM ee_c20 c WHERE c.g = s.g)::INTEGER AS clusters FROM se s
UNION ALL
SELECT 'manhattan', s.g::INTEGER, s.final_cost, (SELECT count(*) FROM em_c20 c WHERE c.g = s.g)::INTEGER FROM sm s
