-- 20 Euclidean iterations over four lineitem columns from fixed seeds: full history.
WITH lpts AS MATERIALIZED (SELECT row_number() OVER () AS rid, [l_quantity::DOUBLE, l_extendedprice::DOUBLE, l_discount::DOUBLE, l_tax::DOUBLE] AS features FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL),
e_c0 AS MATERIALIZED (SELECT j::INTEGER AS cluster_id, [5.0 * j + 1, 10000.0 * (j + 1), 0.05, 0.04] AS c FROM range(10) t(j)),
e_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM lpts p CROSS JOIN e_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM lpts p CROSS JOIN e_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
e_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM e_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
e_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM e_a19 GROUP BY cluster_id)
SELECT 0::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s0) AS cost FROM e_c1 c JOIN e_s0 s USING (cluster_id)
UNION ALL
SELECT 1::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s1) AS cost FROM e_c2 c JOIN e_s1 s USING (cluster_id)
UNION ALL
SELECT 2::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s2) AS cost FROM e_c3 c JOIN e_s2 s USING (cluster_id)
UNION ALL
SELECT 3::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s3) AS cost FROM e_c4 c JOIN e_s3 s USING (cluster_id)
UNION ALL
SELECT 4::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s4) AS cost FROM e_c5 c JOIN e_s4 s USING (cluster_id)
UNION ALL
SELECT 5::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s5) AS cost FROM e_c6 c JOIN e_s5 s USING (cluster_id)
UNION ALL
SELECT 6::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s6) AS cost FROM e_c7 c JOIN e_s6 s USING (cluster_id)
UNION ALL
SELECT 7::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s7) AS cost FROM e_c8 c JOIN e_s7 s USING (cluster_id)
UNION ALL
SELECT 8::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s8) AS cost FROM e_c9 c JOIN e_s8 s USING (cluster_id)
UNION ALL
SELECT 9::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s9) AS cost FROM e_c10 c JOIN e_s9 s USING (cluster_id)
UNION ALL
SELECT 10::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s10) AS cost FROM e_c11 c JOIN e_s10 s USING (cluster_id)
UNION ALL
SELECT 11::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s11) AS cost FROM e_c12 c JOIN e_s11 s USING (cluster_id)
UNION ALL
SELECT 12::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s12) AS cost FROM e_c13 c JOIN e_s12 s USING (cluster_id)
UNION ALL
SELECT 13::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s13) AS cost FROM e_c14 c JOIN e_s13 s USING (cluster_id)
UNION ALL
SELECT 14::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s14) AS cost FROM e_c15 c JOIN e_s14 s USING (cluster_id)
UNION ALL
SELECT 15::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s15) AS cost FROM e_c16 c JOIN e_s15 s USING (cluster_id)
UNION ALL
SELECT 16::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s16) AS cost FROM e_c17 c JOIN e_s16 s USING (cluster_id)
UNION ALL
SELECT 17::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s17) AS cost FROM e_c18 c JOIN e_s17 s USING (cluster_id)
UNION ALL
SELECT 18::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s18) AS cost FROM e_c19 c JOIN e_s18 s USING (cluster_id)
UNION ALL
SELECT 19::INTEGER AS iteration, c.cluster_id, c.c AS centroid, s.size, (SELECT sum(cost) FROM e_s19) AS cost FROM e_c20 c JOIN e_s19 s USING (cluster_id)
