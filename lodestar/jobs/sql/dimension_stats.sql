-- Per position over rows with features: values, zeros, non-finite values, finite mean/min/max.
WITH long AS (
    SELECT unnest(features) AS v, unnest(range(len(features))) AS dim FROM vectors WHERE features IS NOT NULL
)
SELECT dim::INTEGER AS dim, count(*) AS numbers, count(*) FILTER (v = 0) AS zeros,
       count(*) FILTER (NOT isfinite(v)) AS non_finite,
       avg(v) FILTER (isfinite(v)) AS mean, min(v) FILTER (isfinite(v)) AS min_value,
       max(v) FILTER (isfinite(v)) AS max_value
FROM long GROUP BY dim
