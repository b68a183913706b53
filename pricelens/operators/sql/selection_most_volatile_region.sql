SELECT selection_id, region, std_price FROM (
    SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY std_price DESC, region ASC) AS rn
    FROM slevels WHERE std_price IS NOT NULL) WHERE rn = 1
