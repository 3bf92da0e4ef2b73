WITH m AS (
  SELECT province_name, 'avg_temp' AS measure, avg_temp_staged AS before, avg_temp AS after FROM weather
  UNION ALL SELECT province_name, 'avg_max_temp', avg_max_temp_staged, avg_max_temp FROM weather
  UNION ALL SELECT province_name, 'avg_min_temp', avg_min_temp_staged, avg_min_temp FROM weather
)
SELECT province_name, measure, count(*) AS rows, count(*) FILTER (WHERE before IS NULL) AS missing,
       count(*) FILTER (WHERE before IS NULL AND after IS NOT NULL) AS imputed,
       count(*) FILTER (WHERE after IS NULL) AS still_missing
FROM m GROUP BY province_name, measure
