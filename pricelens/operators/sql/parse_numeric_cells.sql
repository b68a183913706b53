SELECT sheet_id, line_no, num[1] AS buying_price_vnd, num[2] AS selling_price_vnd, num[3] AS quantity_sold,
       num[4] AS feed_cost_vnd
FROM parsed
