-- Cost curves of 20 Euclidean and Manhattan iterations on the embeddings, seeded with vec_id 0..9.
WITH epts AS MATERIALIZED (SELECT row_number() OVER () AS rid, embedding::DOUBLE[] AS features FROM embeddings WHERE embedding IS NOT NULL),
e_c0 AS MATERIALIZED (SELECT vec_id::INTEGER AS cluster_id, embedding::DOUBLE[] AS c FROM embeddings WHERE vec_id BETWEEN 0 AND 9 AND embedding IS NOT NULL),
e_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN e_c0 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c1 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c2 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c3 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c4 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c5 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c6 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c7 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c8 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c9 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c10 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c11 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c12 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c13 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c14 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c15 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c16 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c17 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c18 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
        FROM epts p CROSS JOIN e_c19 c WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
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
m_c0 AS MATERIALIZED (SELECT vec_id::INTEGER AS cluster_id, embedding::DOUBLE[] AS c FROM embeddings WHERE vec_id BETWEEN 0 AND 9 AND embedding IS NOT NULL),
m_a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c0 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a0 GROUP BY cluster_id),
m_a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c1 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a1 GROUP BY cluster_id),
m_a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c2 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a2 GROUP BY cluster_id),
m_a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c3 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a3 GROUP BY cluster_id),
m_a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c4 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a4 GROUP BY cluster_id),
m_a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c5 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a5 GROUP BY cluster_id),
m_a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c6 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a6 GROUP BY cluster_id),
m_a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c7 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a7 GROUP BY cluster_id),
m_a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c8 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a8 GROUP BY cluster_id),
m_a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c9 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a9 GROUP BY cluster_id),
m_a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c10 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a10 GROUP BY cluster_id),
m_a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c11 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a11 GROUP BY cluster_id),
m_a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c12 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a12 GROUP BY cluster_id),
m_a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c13 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a13 GROUP BY cluster_id),
m_a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c14 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a14 GROUP BY cluster_id),
m_a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c15 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a15 GROUP BY cluster_id),
m_a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c16 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a16 GROUP BY cluster_id),
m_a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c17 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a17 GROUP BY cluster_id),
m_a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c18 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a18 GROUP BY cluster_id),
m_a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y) ASC, c.cluster_id DESC) AS rn
        FROM epts p CROSS JOIN m_c19 c WHERE isfinite(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: abs(z[1] - z[2])), lambda x, y: x + y))
    ) WHERE rn = 1
),
m_c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM m_a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
m_s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance) AS cost FROM m_a19 GROUP BY cluster_id)
SELECT 'euclidean' AS metric, s.iteration::INTEGER AS iteration, s.cost, k.clusters::INTEGER AS clusters FROM (SELECT iteration, sum(cost) AS cost FROM (SELECT * FROM e_s0 UNION ALL SELECT * FROM e_s1 UNION ALL SELECT * FROM e_s2 UNION ALL SELECT * FROM e_s3 UNION ALL SELECT * FROM e_s4 UNION ALL SELECT * FROM e_s5 UNION ALL SELECT * FROM e_s6 UNION ALL SELECT * FROM e_s7 UNION ALL SELECT * FROM e_s8 UNION ALL SELECT * FROM e_s9 UNION ALL SELECT * FROM e_s10 UNION ALL SELECT * FROM e_s11 UNION ALL SELECT * FROM e_s12 UNION ALL SELECT * FROM e_s13 UNION ALL SELECT * FROM e_s14 UNION ALL SELECT * FROM e_s15 UNION ALL SELECT * FROM e_s16 UNION ALL SELECT * FROM e_s17 UNION ALL SELECT * FROM e_s18 UNION ALL SELECT * FROM e_s19) GROUP BY iteration) s JOIN (SELECT 0 AS iteration, count(*) AS clusters FROM e_c0 UNION ALL SELECT 1 AS iteration, count(*) AS clusters FROM e_c1 UNION ALL SELECT 2 AS iteration, count(*) AS clusters FROM e_c2 UNION ALL SELECT 3 AS iteration, count(*) AS clusters FROM e_c3 UNION ALL SELECT 4 AS iteration, count(*) AS clusters FROM e_c4 UNION ALL SELECT 5 AS iteration, count(*) AS clusters FROM e_c5 UNION ALL SELECT 6 AS iteration, count(*) AS clusters FROM e_c6 UNION ALL SELECT 7 AS iteration, count(*) AS clusters FROM e_c7 UNION ALL SELECT 8 AS iteration, count(*) AS clusters FROM e_c8 UNION ALL SELECT 9 AS iteration, count(*) AS clusters FROM e_c9 UNION ALL SELECT 10 AS iteration, count(*) AS clusters FROM e_c10 UNION ALL SELECT 11 AS iteration, count(*) AS clusters FROM e_c11 UNION ALL SELECT 12 AS iteration, count(*) AS clusters FROM e_c12 UNION ALL SELECT 13 AS iteration, count(*) AS clusters FROM e_c13 UNION ALL SELECT 14 AS iteration, count(*) AS clusters FROM e_c14 UNION ALL SELECT 15 AS iteration, count(*) AS clusters FROM e_c15 UNION ALL SELECT 16 AS iteration, count(*) AS clusters FROM e_c16 UNION ALL SELECT 17 AS iteration, count(*) AS clusters FROM e_c17 UNION ALL SELECT 18 AS iteration, count(*) AS clusters FROM e_c18 UNION ALL SELECT 19 AS iteration, count(*) AS clusters FROM e_c19) k USING (iteration)
UNION ALL
SELECT 'manhattan', s.iteration::INTEGER, s.cost, k.clusters::INTEGER FROM (SELECT iteration, sum(cost) AS cost FROM (SELECT * FROM m_s0 UNION ALL SELECT * FROM m_s1 UNION ALL SELECT * FROM m_s2 UNION ALL SELECT * FROM m_s3 UNION ALL SELECT * FROM m_s4 UNION ALL SELECT * FROM m_s5 UNION ALL SELECT * FROM m_s6 UNION ALL SELECT * FROM m_s7 UNION ALL SELECT * FROM m_s8 UNION ALL SELECT * FROM m_s9 UNION ALL SELECT * FROM m_s10 UNION ALL SELECT * FROM m_s11 UNION ALL SELECT * FROM m_s12 UNION ALL SELECT * FROM m_s13 UNION ALL SELECT * FROM m_s14 UNION ALL SELECT * FROM m_s15 UNION ALL SELECT * FROM m_s16 UNION ALL SELECT * FROM m_s17 UNION ALL SELECT * FROM m_s18 UNION ALL SELECT * FROM m_s19) GROUP BY iteration) s JOIN (SELECT 0 AS iteration, count(*) AS clusters FROM m_c0 UNION ALL SELECT 1 AS iteration, count(*) AS clusters FROM m_c1 UNION ALL SELECT 2 AS iteration, count(*) AS clusters FROM m_c2 UNION ALL SELECT 3 AS iteration, count(*) AS clusters FROM m_c3 UNION ALL SELECT 4 AS iteration, count(*) AS clusters FROM m_c4 UNION ALL SELECT 5 AS iteration, count(*) AS clusters FROM m_c5 UNION ALL SELECT 6 AS iteration, count(*) AS clusters FROM m_c6 UNION ALL SELECT 7 AS iteration, count(*) AS clusters FROM m_c7 UNION ALL SELECT 8 AS iteration, count(*) AS clusters FROM m_c8 UNION ALL SELECT 9 AS iteration, count(*) AS clusters FROM m_c9 UNION ALL SELECT 10 AS iteration, count(*) AS clusters FROM m_c10 UNION ALL SELECT 11 AS iteration, count(*) AS clusters FROM m_c11 UNION ALL SELECT 12 AS iteration, count(*) AS clusters FROM m_c12 UNION ALL SELECT 13 AS iteration, count(*) AS clusters FROM m_c13 UNION ALL SELECT 14 AS iteration, count(*) AS clusters FROM m_c14 UNION ALL SELECT 15 AS iteration, count(*) AS clusters FROM m_c15 UNION ALL SELECT 16 AS iteration, count(*) AS clusters FROM m_c16 UNION ALL SELECT 17 AS iteration, count(*) AS clusters FROM m_c17 UNION ALL SELECT 18 AS iteration, count(*) AS clusters FROM m_c18 UNION ALL SELECT 19 AS iteration, count(*) AS clusters FROM m_c19) k USING (iteration)
