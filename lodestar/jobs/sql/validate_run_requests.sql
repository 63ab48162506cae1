-- Normalised run requests with the first failing check.
WITH r AS (
    SELECT DISTINCT run_id, lower(trim(metric)) AS metric, seed_set, coalesce(k, 10) AS k,
           coalesce(iterations, 20) AS iterations, resume_run
    FROM run_requests
)
SELECT run_id, metric, seed_set, k::INTEGER AS k, iterations::INTEGER AS iterations,
       CASE WHEN metric IS NULL OR metric NOT IN ('euclidean', 'manhattan') THEN 'bad_metric'
            WHEN seed_set NOT IN (SELECT set_name FROM seed_files) THEN 'unknown_seed_set'
            WHEN k < 1 THEN 'bad_k'
            WHEN iterations < 1 THEN 'bad_iterations'
            WHEN resume_run IS NOT NULL AND resume_run NOT IN (SELECT run_name FROM run_files) THEN 'unknown_run'
            ELSE 'ok' END AS status
FROM r
