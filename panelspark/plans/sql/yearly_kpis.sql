WITH m AS (
  SELECT year, province_name, avg_temp, 'tourists' AS metric, tourists AS value FROM panel
  UNION ALL SELECT year, province_name, avg_temp, 'overnight_stays', overnight_stays FROM panel
), pp AS (
  SELECT year, metric, province_name, sum(value) AS t, avg(avg_temp) AS temp, count(*) AS n
  FROM m GROUP BY year, metric, province_name
), y AS (
  SELECT year, metric, CAST(coalesce(sum(t), 0) AS DECIMAL(28,4)) AS total, avg(temp) AS national_temp,
         count(*) AS provinces, CAST(sum(n) AS BIGINT) AS rows
  FROM pp WHERE year IS NOT NULL GROUP BY year, metric
)
SELECT a.year, a.metric, a.total, a.national_temp, a.provinces, a.rows, b.year IS NOT NULL AS has_prior_year,
       CASE WHEN coalesce(b.total, 0) > 0 THEN 100.0 * CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE)
            ELSE 0.0 END AS change_pct,
       a.national_temp - CASE WHEN b.year IS NULL THEN 0.0 ELSE b.national_temp END AS temp_delta
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.metric = a.metric
