, sweekly AS (
    SELECT selection_id, region, CAST(date AS DATE) + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, avg(price_vnd) AS avg_price
    FROM sv WHERE date IS NOT NULL AND region IS NOT NULL GROUP BY selection_id, region, week_end
),
bweekly AS (
    SELECT selection_id, sel_region, region, CAST(date AS DATE) + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, avg(price_vnd) AS avg_price
    FROM base WHERE date IS NOT NULL AND region IS NOT NULL GROUP BY selection_id, sel_region, region, week_end
)
