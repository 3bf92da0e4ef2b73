SELECT avg(correlation) AS mean_correlation, count(*) AS provinces, count(correlation) AS defined FROM correlation
