-- Per saved run: last complete iteration, whether a partial one follows, iterations with lines.
WITH ks AS (SELECT resume_run AS run_name, max(k) AS k FROM run_requests WHERE resume_run IS NOT NULL GROUP BY 1),
per_it AS (
    SELECT f.run_name, f.iteration, count(*) FILTER (kind = 'cent') AS cents, count(*) FILTER (kind = 'cost') AS costs
    FROM run_files f GROUP BY 1, 2
),
flagged AS (
    SELECT p.*, p.costs >= 1 AND p.cents = coalesce(ks.k, 10) AS complete
    FROM per_it p LEFT JOIN ks USING (run_name)
),
firsts AS (
    SELECT run_name,
           (SELECT min(i) FROM range(0, 1000000) r(i)
            WHERE NOT EXISTS (SELECT 1 FROM flagged g WHERE g.run_name = f.run_name AND g.iteration = i AND g.complete))
               - 1 AS lc
    FROM (SELECT DISTINCT run_name FROM flagged) f
)
SELECT f.run_name, CASE WHEN f.lc < 0 THEN NULL ELSE f.lc END::INTEGER AS last_complete,
       EXISTS (SELECT 1 FROM flagged g WHERE g.run_name = f.run_name AND g.iteration > f.lc) AS partial,
       (SELECT count(DISTINCT iteration) FROM flagged g WHERE g.run_name = f.run_name)::INTEGER AS saved_iterations
FROM firsts f
