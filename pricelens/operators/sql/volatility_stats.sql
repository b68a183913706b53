SELECT * FROM stats
