-- Running yearly demand after the shock years against 2019.
WITH k AS (
  SELECT province_name, metric, max(date) AS last_known FROM filled WHERE NOT filled GROUP BY ALL
), m AS (
  SELECT f.* FROM filled f JOIN k ON f.province_name = k.province_name AND f.metric = k.metric AND f.date <= k.last_known
), r AS (
  SELECT a.province_name, a.metric, a.date, sum(b.value) AS total
  FROM m a JOIN m b ON a.province_name = b.province_name AND a.metric = b.metric
       AND b.date <= a.date AND b.date > a.date - INTERVAL 12 MONTH
  GROUP BY ALL HAVING count(*) = 12
), base AS (
  SELECT province_name, metric, sum(value) AS base_total FROM m WHERE year(date) = 2019
  GROUP BY ALL HAVING count(*) = 12 AND count(*) FILTER (WHERE filled) <= 3 AND sum(value) > 0
), s AS (SELECT * FROM r JOIN base USING (province_name, metric)),
lowest AS (
  SELECT province_name, metric, min(total) AS least FROM s WHERE year(date) IN (2020, 2021) GROUP BY ALL
), low AS (
  SELECT province_name, metric, min(date) AS low_date, arg_min(total, date) AS low_total
  FROM s JOIN lowest USING (province_name, metric)
  WHERE year(date) IN (2020, 2021) AND total < least + 1e-9 * base_total GROUP BY ALL
)
SELECT province_name, metric, base_total, low_date, 100 * (low_total - base_total) / base_total AS low_pct,
       CASE WHEN low_total > base_total * (1 - 1e-9) THEN 'no_fall' WHEN back IS NOT NULL THEN 'recovered' ELSE 'below' END AS outcome,
       CASE WHEN low_total <= base_total * (1 - 1e-9) THEN back END AS recovered_date,
       100 * (latest - base_total) / base_total AS latest_pct
FROM (
  SELECT province_name, metric, base_total, low_date, low_total, arg_max(total, date) AS latest,
         min(CASE WHEN date > low_date AND total > base_total * (1 - 1e-9) THEN date END) AS back
  FROM s JOIN low USING (province_name, metric) GROUP BY ALL
)
