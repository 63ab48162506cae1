-- Per landed file: line counts by status, CRLF lines and ok lines holding non-finite numbers.
WITH t AS (SELECT file_name, line, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+') AS toks FROM point_lines),
s AS (
    SELECT file_name, line, toks,
           CASE WHEN len(toks) = 0 THEN 'blank'
                WHEN NOT list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'))) THEN 'bad_token'
                WHEN len(toks) <> 58 THEN 'bad_width'
                ELSE 'ok' END AS status
    FROM t
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'blank') AS blank,
       count(*) FILTER (status = 'bad_token') AS bad_token, count(*) FILTER (status = 'bad_width') AS bad_width,
       count(*) FILTER (suffix(line, chr(13))) AS crlf,
       count(*) FILTER (status = 'ok' AND NOT list_bool_and(list_transform(toks, lambda x: isfinite(TRY_CAST(x AS DOUBLE)))))
           AS non_finite
FROM s GROUP BY file_name
