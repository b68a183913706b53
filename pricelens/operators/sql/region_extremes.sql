, means AS (SELECT region, avg(price_vnd) AS avg_price FROM observations WHERE region IS NOT NULL GROUP BY region),
ordered AS (SELECT *, row_number() OVER (ORDER BY avg_price DESC, region ASC) AS pos, count(*) OVER () AS n FROM means)
SELECT t.region AS top_region, t.avg_price AS top_price, l.region AS low_region, l.avg_price AS low_price
FROM ordered t JOIN ordered l ON t.pos = 1 AND l.pos = l.n WHERE t.n >= 2
