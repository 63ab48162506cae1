-- Landed lines that parse and are 58 wide, as typed points.
WITH t AS (SELECT file_name, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+') AS toks FROM point_lines),
s AS (
    SELECT file_name, line_no, toks,
           CASE WHEN len(toks) = 0 THEN 'blank'
                WHEN NOT list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'))) THEN 'bad_token'
                ELSE 'ok' END AS status
    FROM t
)
SELECT file_name, line_no, list_transform(toks, lambda x: x::DOUBLE) AS features
FROM s WHERE status = 'ok' AND len(toks) = 58
