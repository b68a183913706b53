SELECT region, week_end, base_week, link_week, n_items, 100 * exp(level) AS price_index FROM chain
