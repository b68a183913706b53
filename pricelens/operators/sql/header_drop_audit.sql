SELECT r.sheet_id, r.line_no,
       CASE WHEN list_bool_or(list_transform(r.v, lambda c: coalesce(lower(c) LIKE '%date%', false))) THEN 'date'
            WHEN list_bool_or(list_transform(r.v, lambda c: coalesce(lower(c) LIKE '%region%', false))) THEN 'region'
            WHEN list_bool_or(list_transform(r.v, lambda c: coalesce(lower(c) LIKE '%selling%', false))) THEN 'selling'
            WHEN list_bool_or(list_transform(r.v, lambda c: coalesce(lower(c) LIKE '%market%', false))) THEN 'market'
            ELSE 'egg' END AS token,
       coalesce(regexp_full_match(regexp_replace(r.v[5], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(regexp_replace(r.v[5], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)), false) AS has_price,
       r.v[2] AS date, r.v[7] AS market, r.v[8] AS region, r.v[9] AS egg_type, r.v[5] AS selling_price_vnd
FROM reader r LEFT JOIN kept k USING (sheet_id, line_no)
WHERE k.sheet_id IS NULL
