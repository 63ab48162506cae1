-- Final Euclidean clusters as a majority-vote classifier of the last position.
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
allpts AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM vectors),
e_c0 AS MATERIALIZED (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'close'),
e_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a0 GROUP BY cluster_id),
e_a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a1 GROUP BY cluster_id),
e_a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a2 GROUP BY cluster_id),
e_a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a3 GROUP BY cluster_id),
e_a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a4 GROUP BY cluster_id),
e_a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a5 GROUP BY cluster_id),
e_a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a6 GROUP BY cluster_id),
e_a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a7 GROUP BY cluster_id),
e_a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a8 GROUP BY cluster_id),
e_a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a9 GROUP BY cluster_id),
e_a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a10 GROUP BY cluster_id),
e_a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a11 GROUP BY cluster_id),
e_a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a12 GROUP BY cluster_id),
e_a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a13 GROUP BY cluster_id),
e_a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a14 GROUP BY cluster_id),
e_a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a15 GROUP BY cluster_id),
e_a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a16 GROUP BY cluster_id),
e_a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a17 GROUP BY cluster_id),
e_a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a18 GROUP BY cluster_id),
e_a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN e_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a19 GROUP BY cluster_id),
ef AS MATERIALIZED (
    SELECT p.*, b.cluster_id, b.distance FROM allpts p LEFT JOIN (
        SELECT rid, cluster_id, distance FROM (
            SELECT p.rid, c.cluster_id, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
                   row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
            FROM allpts p CROSS JOIN e_c20 c WHERE p.features IS NOT NULL AND isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
        ) WHERE rn = 1
    ) b USING (rid)
),
per AS (
    SELECT cluster_id, count(*) AS size, count(*) FILTER (features[58] = 1.0) AS ones,
           count(*) FILTER (features[58] = 0.0) AS zeros
    FROM ef WHERE cluster_id IS NOT NULL GROUP BY cluster_id
),
pred AS (
    SELECT cluster_id, size, CASE WHEN ones * 2 > size THEN 1 ELSE 0 END AS predicted,
           CASE WHEN ones * 2 > size THEN ones ELSE zeros END AS correct FROM per
)
SELECT cluster_id, size, predicted, correct FROM pred
UNION ALL
SELECT NULL, sum(size), NULL, sum(correct) FROM pred
