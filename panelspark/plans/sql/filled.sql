-- Interior gaps filled linearly by month position, edges with the nearest known value.
WITH k AS (
  SELECT *, year(date) * 12 + month(date) AS pos FROM regular
), n AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp,
    last_value(value IGNORE NULLS) OVER fw AS pv,
    first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np,
    first_value(value IGNORE NULLS) OVER bw AS nv,
    count(*) OVER (PARTITION BY province_name, metric) AS months,
    count(value) OVER (PARTITION BY province_name, metric) AS known
  FROM k
  WINDOW fw AS (PARTITION BY province_name, metric ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY province_name, metric ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT province_name, metric, date,
       coalesce(value, CASE WHEN pp IS NOT NULL AND np IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp) END, pv, nv) AS value,
       value IS NULL AS filled, CAST(months AS INTEGER) AS months, months >= 24 AND known > 0 AS decomposable
FROM n
