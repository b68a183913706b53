SELECT region, std_price FROM levels WHERE std_price IS NOT NULL ORDER BY std_price DESC, region ASC LIMIT 1
