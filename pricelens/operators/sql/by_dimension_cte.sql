, dweekly AS (
    SELECT egg_type, market, region, CAST(date AS DATE) + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, price_vnd
    FROM observations WHERE date IS NOT NULL AND region IS NOT NULL
)
