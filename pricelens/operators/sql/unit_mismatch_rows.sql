SELECT sheet_id, line_no, market, region, selling_price_vnd, price_vnd FROM observations
WHERE CASE WHEN (SELECT factor FROM scale) = 1000.0 THEN selling_price_vnd >= 100
           ELSE selling_price_vnd > 0 AND selling_price_vnd < 100 END
