, grouped AS (
    SELECT count(*) AS n_copies, count(DISTINCT sheet_id) AS n_sheets, min(sheet_id) AS first_sheet,
           date, region, price_vnd,
           list(line_no ORDER BY sheet_id, line_no)[1] AS first_line
    FROM observations
    GROUP BY blank, date, unit, buying_price_vnd, selling_price_vnd, quantity_sold, market, region, egg_type,
             feed_cost_vnd, buyer_type, weather, event_impact, source, notes, extra, extras, price_vnd
)
SELECT first_sheet AS sheet_id, first_line AS line_no, n_copies, n_sheets, date, region, price_vnd
FROM grouped WHERE n_copies >= 2
