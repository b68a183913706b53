, weekly AS (
    SELECT region, CAST(date AS DATE) + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, avg(price_vnd) AS avg_price
    FROM observations WHERE date IS NOT NULL AND region IS NOT NULL
    GROUP BY region, week_end
)
