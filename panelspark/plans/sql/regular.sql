-- Regular monthly series per province and metric over the province's own panel span.
WITH p AS (SELECT province_name, make_date(year, month, 1) AS date, tourists, overnight_stays FROM panel),
span AS (SELECT province_name, min(date) AS lo, max(date) AS hi FROM p GROUP BY province_name),
cal AS (SELECT province_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM span),
metrics AS (SELECT 'tourists' AS metric UNION ALL SELECT 'overnight_stays')
SELECT c.province_name, metrics.metric, c.date,
       CAST(CASE metrics.metric WHEN 'tourists' THEN p.tourists ELSE p.overnight_stays END AS DOUBLE) AS value,
       p.date IS NOT NULL AS present
FROM cal c CROSS JOIN metrics LEFT JOIN p ON p.province_name = c.province_name AND p.date = c.date
