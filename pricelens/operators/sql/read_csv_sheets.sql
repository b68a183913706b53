SELECT c.file_path, r.line_no, r.v[1] AS blank, r.v[2] AS date, r.v[3] AS unit, r.v[4] AS buying_price_vnd,
       r.v[5] AS selling_price_vnd, r.v[6] AS quantity_sold, r.v[7] AS market, r.v[8] AS region,
       r.v[9] AS egg_type, r.v[10] AS feed_cost_vnd, r.v[11] AS buyer_type, r.v[12] AS weather,
       r.v[13] AS event_impact, r.v[14] AS source, r.v[15] AS notes, r.v[16] AS extra,
       CASE WHEN len(r.v) > 16 THEN r.v[17:] ELSE []::VARCHAR[] END AS extras
FROM reader r JOIN ranked_sheets c ON c.sheet_id = r.sheet_id AND c.rn = 1
