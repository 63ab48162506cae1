-- Cost curves of both metrics from the 'close' and 'spread' seeds.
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
ec_c0 AS MATERIALIZED (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'close'),
ec_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a0 GROUP BY cluster_id),
ec_a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a1 GROUP BY cluster_id),
ec_a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a2 GROUP BY cluster_id),
ec_a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a3 GROUP BY cluster_id),
ec_a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a4 GROUP BY cluster_id),
ec_a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a5 GROUP BY cluster_id),
ec_a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a6 GROUP BY cluster_id),
ec_a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a7 GROUP BY cluster_id),
ec_a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a8 GROUP BY cluster_id),
ec_a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a9 GROUP BY cluster_id),
ec_a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a10 GROUP BY cluster_id),
ec_a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a11 GROUP BY cluster_id),
ec_a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a12 GROUP BY cluster_id),
ec_a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a13 GROUP BY cluster_id),
ec_a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a14 GROUP BY cluster_id),
ec_a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a15 GROUP BY cluster_id),
ec_a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a16 GROUP BY cluster_id),
ec_a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a17 GROUP BY cluster_id),
ec_a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a18 GROUP BY cluster_id),
ec_a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ec_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
ec_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ec_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ec_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM ec_a19 GROUP BY cluster_id),
mc_c0 AS MATERIALIZED (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'close'),
mc_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c0 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a0 GROUP BY cluster_id),
mc_a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c1 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a1 GROUP BY cluster_id),
mc_a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c2 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a2 GROUP BY cluster_id),
mc_a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c3 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a3 GROUP BY cluster_id),
mc_a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c4 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a4 GROUP BY cluster_id),
mc_a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c5 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a5 GROUP BY cluster_id),
mc_a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c6 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a6 GROUP BY cluster_id),
mc_a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c7 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a7 GROUP BY cluster_id),
mc_a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c8 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a8 GROUP BY cluster_id),
mc_a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c9 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a9 GROUP BY cluster_id),
mc_a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c10 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a10 GROUP BY cluster_id),
mc_a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c11 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a11 GROUP BY cluster_id),
mc_a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c12 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a12 GROUP BY cluster_id),
mc_a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c13 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a13 GROUP BY cluster_id),
mc_a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c14 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a14 GROUP BY cluster_id),
mc_a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c15 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a15 GROUP BY cluster_id),
mc_a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c16 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a16 GROUP BY cluster_id),
mc_a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c17 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a17 GROUP BY cluster_id),
mc_a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c18 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a18 GROUP BY cluster_id),
mc_a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN mc_c19 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
mc_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM mc_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
mc_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM mc_a19 GROUP BY cluster_id),
es_c0 AS MATERIALIZED (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'spread'),
es_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a0 GROUP BY cluster_id),
es_a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a1 GROUP BY cluster_id),
es_a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a2 GROUP BY cluster_id),
es_a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a3 GROUP BY cluster_id),
es_a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a4 GROUP BY cluster_id),
es_a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a5 GROUP BY cluster_id),
es_a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a6 GROUP BY cluster_id),
es_a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a7 GROUP BY cluster_id),
es_a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a8 GROUP BY cluster_id),
es_a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a9 GROUP BY cluster_id),
es_a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a10 GROUP BY cluster_id),
es_a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a11 GROUP BY cluster_id),
es_a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a12 GROUP BY cluster_id),
es_a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a13 GROUP BY cluster_id),
es_a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a14 GROUP BY cluster_id),
es_a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a15 GROUP BY cluster_id),
es_a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a16 GROUP BY cluster_id),
es_a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a17 GROUP BY cluster_id),
es_a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a18 GROUP BY cluster_id),
es_a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN es_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
es_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM es_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
es_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM es_a19 GROUP BY cluster_id),
ms_c0 AS MATERIALIZED (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'spread'),
ms_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c0 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a0 GROUP BY cluster_id),
ms_a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c1 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a1 GROUP BY cluster_id),
ms_a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c2 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a2 GROUP BY cluster_id),
ms_a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c3 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a3 GROUP BY cluster_id),
ms_a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c4 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a4 GROUP BY cluster_id),
ms_a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c5 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a5 GROUP BY cluster_id),
ms_a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c6 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a6 GROUP BY cluster_id),
ms_a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c7 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a7 GROUP BY cluster_id),
ms_a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c8 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a8 GROUP BY cluster_id),
ms_a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c9 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a9 GROUP BY cluster_id),
ms_a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c10 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a10 GROUP BY cluster_id),
ms_a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c11 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a11 GROUP BY cluster_id),
ms_a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c12 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a12 GROUP BY cluster_id),
ms_a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c13 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a13 GROUP BY cluster_id),
ms_a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c14 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a14 GROUP BY cluster_id),
ms_a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c15 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a15 GROUP BY cluster_id),
ms_a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c16 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a16 GROUP BY cluster_id),
ms_a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c17 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a17 GROUP BY cluster_id),
ms_a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c18 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a18 GROUP BY cluster_id),
ms_a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN ms_c19 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
ms_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM ms_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
ms_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM ms_a19 GROUP BY cluster_id),
curves AS (
    SELECT 'euclidean' AS metric, 'close' AS seed_set, iteration, sum(cost) AS cost FROM (SELECT * FROM ec_s0 UNION ALL SELECT * FROM ec_s1 UNION ALL SELECT * FROM ec_s2 UNION ALL SELECT * FROM ec_s3 UNION ALL SELECT * FROM ec_s4 UNION ALL SELECT * FROM ec_s5 UNION ALL SELECT * FROM ec_s6 UNION ALL SELECT * FROM ec_s7 UNION ALL SELECT * FROM ec_s8 UNION ALL SELECT * FROM ec_s9 UNION ALL SELECT * FROM ec_s10 UNION ALL SELECT * FROM ec_s11 UNION ALL SELECT * FROM ec_s12 UNION ALL SELECT * FROM ec_s13 UNION ALL SELECT * FROM ec_s14 UNION ALL SELECT * FROM ec_s15 UNION ALL SELECT * FROM ec_s16 UNION ALL SELECT * FROM ec_s17 UNION ALL SELECT * FROM ec_s18 UNION ALL SELECT * FROM ec_s19) GROUP BY iteration
    UNION ALL SELECT 'manhattan', 'close', iteration, sum(cost) FROM (SELECT * FROM mc_s0 UNION ALL SELECT * FROM mc_s1 UNION ALL SELECT * FROM mc_s2 UNION ALL SELECT * FROM mc_s3 UNION ALL SELECT * FROM mc_s4 UNION ALL SELECT * FROM mc_s5 UNION ALL SELECT * FROM mc_s6 UNION ALL SELECT * FROM mc_s7 UNION ALL SELECT * FROM mc_s8 UNION ALL SELECT * FROM mc_s9 UNION ALL SELECT * FROM mc_s10 UNION ALL SELECT * FROM mc_s11 UNION ALL SELECT * FROM mc_s12 UNION ALL SELECT * FROM mc_s13 UNION ALL SELECT * FROM mc_s14 UNION ALL SELECT * FROM mc_s15 UNION ALL SELECT * FROM mc_s16 UNION ALL SELECT * FROM mc_s17 UNION ALL SELECT * FROM mc_s18 UNION ALL SELECT * FROM mc_s19) GROUP BY iteration
    UNION ALL SELECT 'euclidean', 'spread', iteration, sum(cost) FROM (SELECT * FROM es_s0 UNION ALL SELECT * FROM es_s1 UNION ALL SELECT * FROM es_s2 UNION ALL SELECT * FROM es_s3 UNION ALL SELECT * FROM es_s4 UNION ALL SELECT * FROM es_s5 UNION ALL SELECT * FROM es_s6 UNION ALL SELECT * FROM es_s7 UNION ALL SELECT * FROM es_s8 UNION ALL SELECT * FROM es_s9 UNION ALL SELECT * FROM es_s10 UNION ALL SELECT * FROM es_s11 UNION ALL SELECT * FROM es_s12 UNION ALL SELECT * FROM es_s13 UNION ALL SELECT * FROM es_s14 UNION ALL SELECT * FROM es_s15 UNION ALL SELECT * FROM es_s16 UNION ALL SELECT * FROM es_s17 UNION ALL SELECT * FROM es_s18 UNION ALL SELECT * FROM es_s19) GROUP BY iteration
    UNION ALL SELECT 'manhattan', 'spread', iteration, sum(cost) FROM (SELECT * FROM ms_s0 UNION ALL SELECT * FROM ms_s1 UNION ALL SELECT * FROM ms_s2 UNION ALL SELECT * FROM ms_s3 UNION ALL SELECT * FROM ms_s4 UNION ALL SELECT * FROM ms_s5 UNION ALL SELECT * FROM ms_s6 UNION ALL SELECT * FROM ms_s7 UNION ALL SELECT * FROM ms_s8 UNION ALL SELECT * FROM ms_s9 UNION ALL SELECT * FROM ms_s10 UNION ALL SELECT * FROM ms_s11 UNION ALL SELECT * FROM ms_s12 UNION ALL SELECT * FROM ms_s13 UNION ALL SELECT * FROM ms_s14 UNION ALL SELECT * FROM ms_s15 UNION ALL SELECT * FROM ms_s16 UNION ALL SELECT * FROM ms_s17 UNION ALL SELECT * FROM ms_s18 UNION ALL SELECT * FROM ms_s19) GROUP BY iteration
)
SELECT metric, seed_set, iteration::INTEGER AS iteration, cost,
       1 - cost / first_value(cost) OVER (PARTITION BY metric, seed_set ORDER BY iteration) AS cost_drop
FROM curves
