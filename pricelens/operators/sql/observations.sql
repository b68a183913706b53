-- Observations from raw sheet lines, as a chain of CTEs ending in "observations".
-- Written independently of the DataFrame code; used to check it.
WITH ranked_sheets AS (
    SELECT sheet_id, file_path, received_at,
           row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, sheet_id DESC) AS rn
    FROM price_sheets
),
current_lines AS (
    SELECT DISTINCT ON (l.sheet_id, l.line_no)
           s.file_path, l.sheet_id, s.received_at, l.line_no, l.cells
    FROM price_lines l JOIN ranked_sheets s ON s.sheet_id = l.sheet_id AND s.rn = 1
),
sheet_shape AS (
    SELECT sheet_id,
           max(CASE WHEN line_no = 0 THEN len(cells) END) AS width,
           max(CASE WHEN line_no > 0 THEN len(cells) END) AS longest
    FROM current_lines GROUP BY sheet_id
),
reader AS (
    SELECT l.sheet_id, l.line_no,
           list_transform(range(0, s.width), lambda i:
               CASE WHEN i < len(l.cells)
                         AND l.cells[i + 1] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
                              '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN',
                              'None', 'n/a', 'nan', 'null')
                    THEN l.cells[i + 1] END) AS v
    FROM current_lines l JOIN sheet_shape s USING (sheet_id)
    WHERE l.line_no > 0 AND len(l.cells) > 0 AND (s.longest IS NULL OR s.longest <= s.width)
),
first_rows AS (
    SELECT sheet_id, min(line_no) AS first_line FROM reader GROUP BY sheet_id
),
kept AS (
    SELECT r.* FROM reader r JOIN first_rows f USING (sheet_id)
    WHERE NOT (r.line_no = f.first_line AND list_bool_or(list_transform(r.v, lambda c:
        coalesce(lower(c) LIKE '%date%' OR lower(c) LIKE '%region%' OR lower(c) LIKE '%selling%'
                 OR lower(c) LIKE '%market%' OR lower(c) LIKE '%egg%', false))))
),
cols AS (
    SELECT sheet_id, line_no, v[1] AS blank, v[2] AS date_text, v[3] AS unit, v[4] AS buying,
           v[5] AS selling, v[6] AS qty, v[7] AS market, v[8] AS region, v[9] AS egg_type, v[10] AS feed,
           v[11] AS buyer_type, v[12] AS weather, v[13] AS event_impact, v[14] AS source, v[15] AS notes,
           v[16] AS extra, CASE WHEN len(v) > 16 THEN v[17:] ELSE []::VARCHAR[] END AS extras
    FROM kept
),
first_dates AS (
    SELECT sheet_id, arg_min(date_text, line_no) AS first_text FROM cols
    WHERE date_text IS NOT NULL GROUP BY sheet_id
),
formats AS (
    SELECT sheet_id,
           CASE WHEN try_strptime(first_text, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
                WHEN try_strptime(first_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
                WHEN try_strptime(first_text, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy'
                WHEN try_strptime(first_text, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
                WHEN try_strptime(first_text, '%d-%b-%Y') IS NOT NULL THEN 'dd-MMM-yyyy'
           END AS date_format
    FROM first_dates
),
typed AS (
    SELECT c.sheet_id, c.line_no, c.blank,
           CASE f.date_format
               WHEN 'yyyy-MM-dd' THEN try_strptime(c.date_text, '%Y-%m-%d')
               WHEN 'yyyy-MM-dd HH:mm:ss' THEN try_strptime(c.date_text, '%Y-%m-%d %H:%M:%S')
               WHEN 'MM/dd/yyyy' THEN try_strptime(c.date_text, '%m/%d/%Y')
               WHEN 'dd/MM/yyyy' THEN try_strptime(c.date_text, '%d/%m/%Y')
               WHEN 'dd-MMM-yyyy' THEN try_strptime(c.date_text, '%d-%b-%Y')
               ELSE coalesce(try_strptime(c.date_text, '%Y-%m-%d'), try_strptime(c.date_text, '%Y-%m-%d %H:%M:%S'),
                             try_strptime(c.date_text, '%m/%d/%Y'), try_strptime(c.date_text, '%d/%m/%Y'),
                             try_strptime(c.date_text, '%d-%b-%Y'))
           END AS date,
           c.unit, c.buying, c.selling, c.qty, c.market, c.region, c.egg_type, c.feed, c.buyer_type,
           c.weather, c.event_impact, c.source, c.notes, c.extra, c.extras
    FROM cols c LEFT JOIN formats f USING (sheet_id)
),
parsed AS (
    SELECT sheet_id, line_no, blank, date,
           list_transform([unit, market, region, egg_type, buyer_type, weather, event_impact], lambda t:
               CASE WHEN lower(regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
                         IN ('nan', 'none', '') THEN NULL
                    ELSE regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END) AS txt,
           list_transform([buying, selling, qty, feed], lambda x:
               CASE WHEN regexp_full_match(
                        regexp_replace(x, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(regexp_replace(x, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)
               END) AS num,
           source, notes, extra, extras
    FROM typed
),
scale AS (
    SELECT CASE WHEN median(num[2]) < 100 THEN 1000.0 WHEN median(num[2]) >= 100 THEN 1.0 END AS factor
    FROM parsed
),
observations AS (
    SELECT sheet_id, line_no, blank, date, txt[1] AS unit, num[1] AS buying_price_vnd,
           num[2] AS selling_price_vnd, num[3] AS quantity_sold, txt[2] AS market, txt[3] AS region,
           coalesce(txt[4], 'General egg prices') AS egg_type, num[4] AS feed_cost_vnd,
           txt[5] AS buyer_type, txt[6] AS weather, txt[7] AS event_impact, source, notes, extra, extras,
           num[2] * (SELECT factor FROM scale) AS price_vnd
    FROM parsed
    WHERE num[2] * (SELECT factor FROM scale) IS NOT NULL
)
