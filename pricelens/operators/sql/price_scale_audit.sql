, table_scale AS (SELECT median(num[2]) < 100 AS table_scaled FROM parsed),
per_sheet AS (
    SELECT sheet_id, count(*) AS n_prices, median(num[2]) AS sheet_median FROM parsed
    WHERE num[2] IS NOT NULL GROUP BY sheet_id
)
SELECT sheet_id, n_prices, sheet_median, sheet_median < 100 AS sheet_scaled, table_scaled,
       (sheet_median < 100) <> table_scaled AS disagrees
FROM per_sheet, table_scale
