-- Rows per feed and first failing validity reason.
WITH r AS (
    SELECT source,
           CASE WHEN features IS NULL THEN 'null_features'
                WHEN len(features) <> 58 OR list_contains(list_transform(features, lambda x: x IS NULL), true)
                    THEN 'bad_width'
                WHEN list_bool_or(list_transform(features, lambda x: isnan(x))) THEN 'nan'
                WHEN list_bool_or(list_transform(features, lambda x: isinf(x))) THEN 'infinite'
                WHEN isinf(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b)) THEN 'overflow'
                ELSE 'ok' END AS reason
    FROM vectors
)
SELECT source, reason, count(*) AS row_count FROM r GROUP BY 1, 2
