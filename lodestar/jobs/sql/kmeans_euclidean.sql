-- 20 fixed iterations from the 'close' seeds (euclidean): final centroids and their last member counts.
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
c0 AS MATERIALIZED (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'close'),
a0 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c0 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c1 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a0)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s0 AS (SELECT 0 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a0 GROUP BY cluster_id),
a1 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c1 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c2 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a1)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s1 AS (SELECT 1 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a1 GROUP BY cluster_id),
a2 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c2 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c3 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a2)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s2 AS (SELECT 2 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a2 GROUP BY cluster_id),
a3 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c3 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c4 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a3)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s3 AS (SELECT 3 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a3 GROUP BY cluster_id),
a4 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c4 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c5 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a4)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s4 AS (SELECT 4 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a4 GROUP BY cluster_id),
a5 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c5 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c6 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a5)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s5 AS (SELECT 5 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a5 GROUP BY cluster_id),
a6 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c6 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c7 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a6)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s6 AS (SELECT 6 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a6 GROUP BY cluster_id),
a7 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c7 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c8 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a7)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s7 AS (SELECT 7 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a7 GROUP BY cluster_id),
a8 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c8 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c9 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a8)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s8 AS (SELECT 8 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a8 GROUP BY cluster_id),
a9 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c9 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c10 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a9)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s9 AS (SELECT 9 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a9 GROUP BY cluster_id),
a10 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c10 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c11 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a10)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s10 AS (SELECT 10 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a10 GROUP BY cluster_id),
a11 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c11 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c12 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a11)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s11 AS (SELECT 11 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a11 GROUP BY cluster_id),
a12 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c12 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c13 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a12)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s12 AS (SELECT 12 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a12 GROUP BY cluster_id),
a13 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c13 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c14 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a13)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s13 AS (SELECT 13 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a13 GROUP BY cluster_id),
a14 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c14 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c15 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a14)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s14 AS (SELECT 14 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a14 GROUP BY cluster_id),
a15 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c15 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c16 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a15)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s15 AS (SELECT 15 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a15 GROUP BY cluster_id),
a16 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c16 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c17 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a16)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s16 AS (SELECT 16 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a16 GROUP BY cluster_id),
a17 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c17 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c18 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a17)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s17 AS (SELECT 17 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a17 GROUP BY cluster_id),
a18 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c18 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c19 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a18)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s18 AS (SELECT 18 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a18 GROUP BY cluster_id),
a19 AS MATERIALIZED (
    SELECT rid, cluster_id, distance, features FROM (
        SELECT p.rid, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) ASC, c.cluster_id DESC) AS rn
        FROM pts p CROSS JOIN c19 c
        WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)))
    ) WHERE rn = 1
),
c20 AS MATERIALIZED (
    SELECT cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT cluster_id, dim, avg(v) AS m FROM (
            SELECT cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM a19)
        GROUP BY cluster_id, dim)
    GROUP BY cluster_id
),
s19 AS (SELECT 19 AS iteration, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM a19 GROUP BY cluster_id)
SELECT c.cluster_id, c.c AS centroid, s.size FROM c20 c JOIN s19 s USING (cluster_id)
