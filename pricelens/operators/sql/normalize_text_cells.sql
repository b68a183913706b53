SELECT sheet_id, line_no, txt[1] AS unit, txt[2] AS market, txt[3] AS region,
       coalesce(txt[4], 'General egg prices') AS egg_type, txt[5] AS buyer_type, txt[6] AS weather,
       txt[7] AS event_impact
FROM parsed
