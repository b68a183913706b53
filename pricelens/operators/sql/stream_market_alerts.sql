, unit AS (SELECT sheet_id, CASE WHEN median(selling_price_vnd) < 100 THEN 1000.0 ELSE 1.0 END AS factor FROM observations GROUP BY 1),
named AS (
    SELECT o.sheet_id, s.received_at, selling_price_vnd * factor AS price, CAST(date AS DATE) AS day,
           nfc_normalize(lower(nfc_normalize(regexp_replace(market, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')))) AS market,
           CASE WHEN regexp_matches(egg_type, '[\p{L}\p{N}]') THEN
           nfc_normalize(lower(nfc_normalize(regexp_replace(egg_type, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')))) END AS egg_type
    FROM observations o JOIN unit USING (sheet_id) JOIN ranked_sheets s USING (sheet_id)
    WHERE regexp_matches(market, '[\p{L}\p{N}]')
),
visits AS (
    SELECT *, lead(received_at) OVER (PARTITION BY market ORDER BY received_at, sheet_id) AS next_at
    FROM (SELECT DISTINCT market, sheet_id, received_at FROM named)
),
quotes AS (
    SELECT market, egg_type, sheet_id, received_at, median(price) AS price, max(day) AS latest
    FROM named WHERE price > 0 AND day IS NOT NULL AND egg_type <> 'general egg prices' GROUP BY ALL
),
newer AS (
    SELECT * FROM quotes QUALIFY coalesce(latest > max(latest) OVER (
        PARTITION BY market, egg_type ORDER BY received_at, sheet_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
moves AS (
    SELECT *, lag(price) OVER (PARTITION BY market, egg_type ORDER BY received_at, sheet_id) AS old FROM newer
)
SELECT sheet_id, market, '(All)' AS egg_type, 'silent' AS kind, received_at + INTERVAL 30 DAY AS alert_at, CAST(NULL AS DOUBLE) AS change_pct
FROM visits
WHERE (next_at IS NULL OR next_at > received_at + INTERVAL 30 DAY)
  AND (SELECT max(received_at) FROM price_sheets) > received_at + INTERVAL 30 DAY
UNION ALL
SELECT sheet_id, market, egg_type, 'jump', received_at, (price - old) / old * 100 FROM moves WHERE abs((price - old) / old * 100) > 20
