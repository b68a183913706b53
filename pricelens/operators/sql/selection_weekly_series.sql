SELECT selection_id, region, week_end, avg_price FROM sweekly
