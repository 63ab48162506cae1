-- Feature vectors landed more than once: rows, distinct ids, first landing.
SELECT features, count(*) AS row_count, count(DISTINCT point_id) AS ids, min(ingested_at) AS first_ingested
FROM vectors WHERE features IS NOT NULL GROUP BY features HAVING count(*) > 1
