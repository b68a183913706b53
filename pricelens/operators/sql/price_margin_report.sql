SELECT region, egg_type, date_trunc('month', date)::DATE AS month,
    count(*) FILTER (buying_vnd > 0) AS n_margin_rows,
    avg(price_vnd) FILTER (buying_vnd > 0) - avg(buying_vnd) FILTER (buying_vnd > 0) AS margin_vnd,
    100 * (avg(price_vnd) FILTER (buying_vnd > 0) - avg(buying_vnd) FILTER (buying_vnd > 0)) / avg(buying_vnd) FILTER (buying_vnd > 0) AS margin_pct,
    count(*) FILTER (feed_vnd > 0) AS n_feed_rows,
    avg(feed_vnd) FILTER (feed_vnd > 0) / avg(price_vnd) FILTER (feed_vnd > 0) AS eggs_per_kg_feed
FROM conformed
WHERE date IS NOT NULL AND region IS NOT NULL AND price_vnd > 0
GROUP BY ALL
