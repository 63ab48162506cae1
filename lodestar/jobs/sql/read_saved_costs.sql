-- Saved cost lines as cost curves with the change from the previous iteration.
WITH c AS (
    SELECT run_name, iteration, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+')[1]::DOUBLE AS cost FROM run_files WHERE kind = 'cost'
)
SELECT a.run_name, a.iteration, a.cost, a.cost - b.cost AS change,
       CASE WHEN b.cost IS NULL THEN NULL ELSE a.cost - b.cost > 0 END AS rose
FROM c a LEFT JOIN c b ON a.run_name = b.run_name AND b.iteration = a.iteration - 1
