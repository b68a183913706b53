, vals AS (
    SELECT 'region' AS dimension, region AS value FROM observations WHERE region IS NOT NULL
    UNION ALL SELECT 'market', market FROM observations WHERE market IS NOT NULL
    UNION ALL SELECT 'egg_type', egg_type FROM observations WHERE egg_type IS NOT NULL
),
counted AS (SELECT dimension, value, lower(value) AS folded, count(*) AS n_rows FROM vals GROUP BY dimension, value)
SELECT dimension, folded, value, n_rows FROM (
    SELECT *, count(*) OVER (PARTITION BY dimension, folded) AS n_variants FROM counted) WHERE n_variants >= 2
