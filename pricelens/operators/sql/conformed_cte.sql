, sheet_unit AS (
    SELECT sheet_id, CASE WHEN median(selling_price_vnd) < 100 THEN 1000.0 ELSE 1.0 END AS factor
    FROM observations GROUP BY sheet_id
),
names AS (
    SELECT name, text, count(*) AS n,
           nfc_normalize(lower(nfc_normalize(regexp_replace(text, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')))) AS folded
    FROM (SELECT unnest(['region', 'market', 'egg_type']) AS name, unnest([region, market, egg_type]) AS text FROM observations)
    WHERE regexp_matches(text, '[\p{L}\p{N}]') GROUP BY ALL
),
spelled AS (
    SELECT name, text, CASE WHEN name = 'egg_type' AND folded = 'general egg prices' THEN 'General egg prices'
           ELSE first_value(text) OVER (PARTITION BY name, folded ORDER BY n DESC, text) END AS spelling
    FROM names
),
conformed AS (
    SELECT o.sheet_id, o.line_no, o.date, m.spelling AS market, r.spelling AS region,
           coalesce(e.spelling, 'General egg prices') AS egg_type, selling_price_vnd * factor AS price_vnd,
           buying_price_vnd * factor AS buying_vnd, feed_cost_vnd * factor AS feed_vnd, quantity_sold
    FROM observations o JOIN sheet_unit USING (sheet_id)
    LEFT JOIN spelled m ON m.name = 'market' AND m.text = o.market
    LEFT JOIN spelled r ON r.name = 'region' AND r.text = o.region
    LEFT JOIN spelled e ON e.name = 'egg_type' AND e.text = o.egg_type
)
