, means AS (SELECT selection_id, region, avg(price_vnd) AS avg_price FROM sv WHERE region IS NOT NULL
            GROUP BY selection_id, region),
ordered AS (SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY avg_price DESC, region ASC) AS pos,
                   count(*) OVER (PARTITION BY selection_id) AS n FROM means)
SELECT t.selection_id, t.region AS top_region, t.avg_price AS top_price, l.region AS low_region, l.avg_price AS low_price
FROM ordered t JOIN ordered l ON t.selection_id = l.selection_id AND t.pos = 1 AND l.pos = l.n WHERE t.n >= 2
