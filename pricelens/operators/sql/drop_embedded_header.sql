SELECT sheet_id, line_no, v[1] AS blank, v[2] AS date, v[3] AS unit, v[4] AS buying_price_vnd,
       v[5] AS selling_price_vnd, v[6] AS quantity_sold, v[7] AS market, v[8] AS region, v[9] AS egg_type,
       v[10] AS feed_cost_vnd, v[11] AS buyer_type, v[12] AS weather, v[13] AS event_impact, v[14] AS source,
       v[15] AS notes, v[16] AS extra, CASE WHEN len(v) > 16 THEN v[17:] ELSE []::VARCHAR[] END AS extras
FROM kept
