-- A separate 20-iteration Euclidean run per feed from the 'close' seeds.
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
gpts AS MATERIALIZED (SELECT row_number() OVER () AS rid, source, features FROM vectors WHERE features IS NOT NULL),
g_c0 AS MATERIALIZED (
    SELECT g.source, s.cluster_id, s.c FROM (SELECT DISTINCT source FROM gpts) g
    CROSS JOIN (SELECT cluster_id, c FROM all_seeds WHERE set_name = 'close') s
),
g_a0 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c0 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c1 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a0)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a1 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c1 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c2 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a1)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a2 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c2 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c3 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a2)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a3 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c3 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c4 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a3)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a4 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c4 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c5 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a4)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a5 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c5 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c6 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a5)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a6 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c6 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c7 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a6)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a7 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c7 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c8 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a7)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a8 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c8 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c9 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a8)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a9 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c9 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c10 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a9)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a10 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c10 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c11 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a10)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a11 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c11 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c12 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a11)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a12 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c12 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c13 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a12)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a13 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c13 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c14 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a13)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a14 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c14 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c15 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a14)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a15 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c15 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c16 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a15)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a16 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c16 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c17 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a16)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a17 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c17 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c18 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a17)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a18 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c18 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c19 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a18)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_a19 AS MATERIALIZED (
    SELECT rid, source, cluster_id, distance, features FROM (
        SELECT p.rid, p.source, c.cluster_id, p.features, sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance,
               row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) ASC, c.cluster_id DESC) AS rn
        FROM gpts p JOIN g_c19 c ON p.source IS NOT DISTINCT FROM c.source WHERE isfinite(sqrt(list_reduce(list_transform(list_zip(p.features, c.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)))
    ) WHERE rn = 1
),
g_c20 AS MATERIALIZED (
    SELECT source, cluster_id, list(m ORDER BY dim) AS c FROM (
        SELECT source, cluster_id, dim, avg(v) AS m FROM (
            SELECT source, cluster_id, unnest(features) AS v, unnest(range(len(features))) AS dim FROM g_a19)
        GROUP BY source, cluster_id, dim)
    GROUP BY source, cluster_id
),
g_s AS (SELECT source, cluster_id, count(*) AS size, sum(distance * distance) AS cost FROM g_a19 GROUP BY source, cluster_id)
SELECT c.source, c.cluster_id, c.c AS centroid, s.size,
       sum(s.cost) OVER (PARTITION BY c.source) AS final_cost
FROM g_c20 c JOIN g_s s ON c.source IS NOT DISTINCT FROM s.source AND c.cluster_id = s.cluster_id
