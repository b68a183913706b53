, items AS (
    SELECT region, market, egg_type, CAST(date AS DATE) + (7 - isodow(date))::INT AS week_end, median(price_vnd) AS price
    FROM conformed
    WHERE date IS NOT NULL AND region IS NOT NULL AND market IS NOT NULL AND price_vnd > 0 AND egg_type <> 'General egg prices'
    GROUP BY ALL
),
pairs AS (
    SELECT a.region, a.week_end, b.week_end AS link_week, count(*) AS n_items, avg(ln(a.price / b.price)) AS step
    FROM items a JOIN items b ON a.region = b.region AND a.market = b.market AND a.egg_type = b.egg_type
         AND b.week_end < a.week_end
    GROUP BY ALL
),
links AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY region, week_end ORDER BY link_week DESC) = 1),
chain AS (
    WITH RECURSIVE chained AS (
        SELECT DISTINCT i.region, i.week_end, i.week_end AS base_week, CAST(NULL AS DATE) AS link_week, 0::BIGINT AS n_items, 0.0::DOUBLE AS level
        FROM items i ANTI JOIN links l ON i.region = l.region AND i.week_end = l.week_end
        UNION ALL
        SELECT l.region, l.week_end, c.base_week, l.link_week, l.n_items, c.level + l.step
        FROM links l JOIN chained c ON l.region = c.region AND l.link_week = c.week_end
    )
    SELECT * FROM chained
)
