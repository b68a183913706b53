SELECT region, prev_avg, last_avg, n_weeks FROM rvp
