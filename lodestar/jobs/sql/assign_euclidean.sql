-- Nearest seed of set 'close' (ties to the highest id; non-finite distances never win).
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
pts AS (
    SELECT row_number() OVER () AS rid, point_id, ingested_at, features FROM vectors WHERE features IS NOT NULL
),
dist AS (
    SELECT p.rid, p.point_id, p.ingested_at, p.features, s.set_name, s.cluster_id, sqrt(list_reduce(list_transform(list_zip(p.features, s.c), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda a, b: a + b)) AS distance
    FROM pts p CROSS JOIN all_seeds s
    WHERE s.set_name = 'close'
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY set_name, rid ORDER BY distance, cluster_id DESC) AS rn
    FROM dist WHERE isfinite(distance)
)
SELECT point_id, ingested_at, cluster_id, distance FROM best WHERE rn = 1
