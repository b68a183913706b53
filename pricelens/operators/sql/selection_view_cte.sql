, anchor AS (SELECT max(date) AS a FROM observations),
sv AS (
    SELECT s.selection_id, s.region AS sel_region, o.*
    FROM saved_selections s CROSS JOIN anchor
    JOIN observations o
      ON (s.region IS NULL OR o.region = s.region)
     AND (s.egg_type IS NULL OR o.egg_type = s.egg_type)
     AND (s.market IS NULL OR o.market = s.market)
     AND (s.window_days IS NULL OR anchor.a IS NULL OR o.date IS NULL
          OR o.date >= anchor.a - to_days(s.window_days))
),
base AS (
    SELECT s.selection_id, s.region AS sel_region, o.*
    FROM saved_selections s CROSS JOIN anchor
    JOIN observations o
      ON (s.egg_type IS NULL OR o.egg_type = s.egg_type)
     AND (s.market IS NULL OR o.market = s.market)
     AND (s.window_days IS NULL OR anchor.a IS NULL OR o.date IS NULL
          OR o.date >= anchor.a - to_days(s.window_days))
)
