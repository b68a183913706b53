, rows_ AS (SELECT *, CAST(date AS DATE) AS day FROM conformed WHERE date IS NOT NULL AND region IS NOT NULL),
quotes AS (SELECT region, day AS quoted_on, median(feed_vnd) AS feed_vnd FROM rows_ WHERE feed_vnd > 0 GROUP BY ALL)
SELECT sheet_id, line_no, quoted_on, q.feed_vnd, q.feed_vnd / price_vnd AS eggs_per_kg_feed
FROM rows_ r ASOF LEFT JOIN quotes q ON r.region = q.region AND r.day >= q.quoted_on
WHERE price_vnd > 0
