SELECT region, week_end, avg_price FROM weekly
