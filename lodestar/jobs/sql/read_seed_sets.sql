-- Every seed set as the seed scan reads it: sets with a bad token left out, widths not checked.
WITH seed_lines AS (
    SELECT set_name, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+') AS toks
    FROM seed_files
),
numbered AS (
    SELECT set_name, toks, row_number() OVER (PARTITION BY set_name ORDER BY line_no) AS rn
    FROM seed_lines WHERE len(toks) > 0
),
used AS (SELECT *, rn - 1 AS cluster_id FROM numbered WHERE rn <= 10),
ok_sets AS (
    SELECT set_name FROM used GROUP BY set_name
    HAVING bool_and(list_bool_and(list_transform(toks, lambda t: regexp_full_match(t,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'))))
)
SELECT set_name, cluster_id::INTEGER AS cluster_id, list_transform(toks, lambda x: x::DOUBLE) AS centroid
FROM used JOIN ok_sets USING (set_name)
