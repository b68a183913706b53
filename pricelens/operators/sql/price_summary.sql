SELECT avg(price_vnd) AS avg_price, stddev_samp(price_vnd) AS std_price, count(*) AS n_rows FROM observations
