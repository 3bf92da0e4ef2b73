-- Largest monthly figures with and without today's download, where they differ.
WITH downloaded AS (
  SELECT c.province_name, c.metric, o.Anyo AS year, CAST(replace(o.T3_Periodo, 'M', '') AS INTEGER) AS month,
         CAST(o.Valor AS DECIMAL(18,4)) AS value
  FROM classified c JOIN (SELECT COD, unnest(Data) AS o FROM tourism_series) s ON c.COD = s.COD
  WHERE c.outcome = 'kept' AND o.Secreto IS NULL AND o.Valor IS NOT NULL AND o.Anyo >= 2019),
v AS (SELECT province_name, year, month, metric, value, value AS old FROM staged_tourism
      UNION ALL SELECT province_name, year, month, metric, value, NULL FROM downloaded),
f AS (SELECT province_name, year, month, metric, max(old) AS old_value, max(value) AS new_value
      FROM v GROUP BY province_name, year, month, metric)
SELECT province_name, year, month,
       CASE metric WHEN 'viajeros' THEN 'tourists' ELSE 'overnight_stays' END AS metric, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' ELSE 'raised' END AS change,
       EXISTS (SELECT 1 FROM weather w WHERE w.province_name = f.province_name AND w.year = f.year AND w.month = f.month) AS in_panel
FROM f WHERE new_value IS DISTINCT FROM old_value AND metric IN ('viajeros', 'pernoctaciones')
