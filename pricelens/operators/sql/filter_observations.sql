SELECT sheet_id, line_no, date, market, region, egg_type, price_vnd FROM observations
