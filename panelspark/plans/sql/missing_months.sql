SELECT province_name, metric, count(*) AS months, count(*) FILTER (WHERE value IS NULL) AS missing
FROM regular GROUP BY province_name, metric
