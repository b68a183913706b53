SELECT max(date) AS max_date FROM observations
