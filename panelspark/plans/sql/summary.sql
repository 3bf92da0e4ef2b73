-- Per year, region, province and metric: total and the exact mean temperature rounded to
-- one decimal with ties to even, in integer arithmetic on hundred-millionths.
WITH m AS (
  SELECT year, ccaa, province_name, avg_temp, 'tourists' AS metric, tourists AS value FROM panel
  UNION ALL SELECT year, ccaa, province_name, avg_temp, 'overnight_stays', overnight_stays FROM panel
), g AS (
  SELECT year, ccaa, province_name, metric, CAST(coalesce(sum(value), 0) AS DECIMAL(28,4)) AS total,
         CAST(sum(avg_temp) * 100000000 AS HUGEINT) AS a, CAST(count(avg_temp) AS HUGEINT) * 10000000 AS b,
         count(*) AS months
  FROM m GROUP BY year, ccaa, province_name, metric
), f AS (
  SELECT *, CASE WHEN a >= 0 THEN a // b ELSE -((-a + b - 1) // b) END AS fl FROM g WHERE b > 0
)
SELECT g.year, g.ccaa, g.province_name, g.metric, g.total,
       CAST(CASE WHEN 2 * (f.a - f.fl * f.b) > f.b THEN f.fl + 1
                 WHEN 2 * (f.a - f.fl * f.b) < f.b THEN f.fl
                 WHEN f.fl % 2 = 0 THEN f.fl ELSE f.fl + 1 END AS DOUBLE) / 10 AS avg_temp,
       g.months
FROM g LEFT JOIN f USING (year, ccaa, province_name, metric)
