-- Percent changes of demand over a year against changes of each weather measure.
WITH m AS (
  SELECT province_name, year, month, avg(avg_temp) AS avg_temp, avg(precipitation) AS precipitation,
         avg(sunshine_hours) AS sunshine_hours, avg(humidity) AS humidity, avg(avg_wind) AS avg_wind,
         avg(tourists) AS tourists, avg(overnight_stays) AS overnight_stays
  FROM panel WHERE year NOT IN (2020, 2021) GROUP BY province_name, year, month),
w AS (SELECT * FROM (SELECT * EXCLUDE (tourists, overnight_stays) FROM m)
      UNPIVOT (v FOR measure IN (avg_temp, precipitation, sunshine_hours, humidity, avg_wind))),
d AS (SELECT * FROM (SELECT province_name, year, month, tourists, overnight_stays FROM m)
      UNPIVOT (v FOR metric IN (tourists, overnight_stays))),
p AS (
  SELECT b.province_name, d.metric, w.measure, round(w.v - v.v, 8) AS x, 100 * (d.v - b.v) / b.v AS y
  FROM d JOIN d b ON d.province_name = b.province_name AND d.metric = b.metric AND d.month = b.month AND d.year = b.year + 1
  JOIN w ON w.province_name = d.province_name AND w.year = d.year AND w.month = d.month
  JOIN w v ON v.province_name = b.province_name AND v.year = b.year AND v.month = b.month AND v.measure = w.measure
  WHERE b.v <> 0)
SELECT province_name, metric, measure, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM p GROUP BY province_name, metric, measure HAVING count(*) >= 13
