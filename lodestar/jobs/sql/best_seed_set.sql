-- Every usable seed file run for 20 Euclidean iterations, ranked by the final cost.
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
b_c0 AS MATERIALIZED (SELECT set_name AS g, cluster_id, c FROM all_seeds),
b_a0 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c1 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a0)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a1 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c2 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a1)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a2 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c3 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a2)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a3 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c4 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a3)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a4 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c5 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a4)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a5 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c6 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a5)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a6 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c7 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a6)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a7 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c8 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a7)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a8 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c9 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a8)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a9 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c10 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a9)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a10 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c11 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a10)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a11 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c12 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a11)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a12 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c13 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a12)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a13 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c14 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a13)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a14 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c15 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a14)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a15 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c16 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a15)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a16 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c17 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a16)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a17 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c18 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a17)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a18 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c19 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a18)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
b_a19 AS MATERIALIZED (
    SELECT g, rid, cluster_id, distance, features FROM (
        SELECT c.g, p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
b_c20 AS MATERIALIZED (
    SELECT g, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT g, cluster_id, dim, avg(v) AS m FROM (
            SELECT g, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM b_a19)
        GROUP BY g, cluster_id, dim)
    GROUP BY g, cluster_id
),
scored AS (
    SELECT g, sum(distance * distance) AS final_cost FROM (
        SELECT c.g, p.rid, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY c.g, p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN b_c20 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1 GROUP BY g
),
clusters AS (SELECT g, count(*) AS clusters FROM b_c20 GROUP BY g)
SELECT s.g AS set_name, s.final_cost, k.clusters::INTEGER AS clusters,
       row_number() OVER (ORDER BY s.final_cost ASC, s.g ASC)::INTEGER AS rank_no
FROM scored s JOIN clusters k USING (g)
