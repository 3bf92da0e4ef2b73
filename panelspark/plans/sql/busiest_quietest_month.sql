WITH p AS (
  SELECT province_name, metric, CAST(month(date) AS INTEGER) AS month, avg(value) AS mean_value
  FROM filled WHERE decomposable GROUP BY province_name, metric, month(date)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY province_name, metric ORDER BY mean_value DESC, month) AS rb,
            row_number() OVER (PARTITION BY province_name, metric ORDER BY mean_value ASC, month) AS rq FROM p
)
SELECT a.province_name, a.metric, a.month AS busiest_month, a.mean_value AS busiest_value,
       strftime(make_date(2000, a.month, 1), '%b') AS busiest_label,
       b.month AS quietest_month, b.mean_value AS quietest_value,
       strftime(make_date(2000, b.month, 1), '%b') AS quietest_label
FROM r a JOIN r b ON a.province_name = b.province_name AND a.metric = b.metric AND a.rb = 1 AND b.rq = 1
