, index_rows AS (SELECT region, base_week, year(week_end) AS year, month(week_end) AS month, 100 * exp(level) AS price_index FROM chain),
levels AS (SELECT region, year, month, avg(price_index) AS level FROM index_rows GROUP BY ALL),
full_years AS (
    SELECT region, year FROM index_rows GROUP BY ALL HAVING count(DISTINCT month) = 12 AND count(DISTINCT base_week) = 1
),
ratios AS (SELECT region, year, month, level / avg(level) OVER (PARTITION BY region, year) AS ratio FROM levels SEMI JOIN full_years USING (region, year))
SELECT region, month::INT AS month, 100 * avg(ratio) AS seasonal_index, count(*) AS n_years FROM ratios GROUP BY ALL
