, opts AS (
    SELECT DISTINCT 'region' AS dimension, region AS value FROM observations WHERE region IS NOT NULL
    UNION SELECT DISTINCT 'egg_type', egg_type FROM observations
    UNION SELECT DISTINCT 'market', market FROM observations WHERE market IS NOT NULL
),
has AS (SELECT selection_id, count(*) > 0 AS has_rows FROM sv GROUP BY selection_id)
SELECT s.selection_id,
       CASE WHEN s.region IS NOT NULL THEN s.region IN (SELECT value FROM opts WHERE dimension = 'region') END AS region_known,
       CASE WHEN s.egg_type IS NOT NULL THEN s.egg_type IN (SELECT value FROM opts WHERE dimension = 'egg_type') END AS egg_type_known,
       CASE WHEN s.market IS NOT NULL THEN s.market IN (SELECT value FROM opts WHERE dimension = 'market') END AS market_known,
       coalesce(h.has_rows, false) AS has_rows
FROM saved_selections s LEFT JOIN has h USING (selection_id)
