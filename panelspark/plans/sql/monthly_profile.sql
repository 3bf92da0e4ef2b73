SELECT province_name, metric, CAST(month(date) AS INTEGER) AS month, avg(value) AS mean_value
FROM filled WHERE decomposable GROUP BY province_name, metric, month(date)
