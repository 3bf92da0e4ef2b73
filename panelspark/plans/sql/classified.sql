-- Province, metric and outcome of every downloaded series.
WITH names AS (SELECT DISTINCT province_name FROM province_map WHERE province_name IS NOT NULL),
s AS (
  SELECT COD, Nombre, n.province_name,
         CASE WHEN contains(Nombre, 'Viajeros. Total.') OR contains(Nombre, 'Viajero. Total categorías. Total.') THEN 'viajeros'
              WHEN contains(Nombre, 'Pernoctaciones. Total.') OR contains(Nombre, 'Pernoctaciones. Total categorías. Total.') THEN 'pernoctaciones'
         END AS m,
         CAST(coalesce(len(Data), 0) AS INTEGER) AS observations
  FROM tourism_series
  LEFT JOIN names n ON contains(Nombre, '.') AND split_part(Nombre, '.', 1) = n.province_name
)
SELECT COD, Nombre, province_name,
       CASE WHEN province_name IS NOT NULL AND m IS NOT NULL THEN m END AS metric,
       CASE WHEN province_name IS NULL THEN 'no_province' WHEN m IS NULL THEN 'no_metric' ELSE 'kept' END AS outcome,
       observations
FROM s
