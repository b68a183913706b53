SELECT DISTINCT 'region' AS dimension, region AS value FROM observations WHERE region IS NOT NULL
UNION SELECT DISTINCT 'egg_type', egg_type FROM observations WHERE egg_type IS NOT NULL
UNION SELECT DISTINCT 'market', market FROM observations WHERE market IS NOT NULL
