-- Domestic and foreign demand per province and their correlation with the temperature.
WITH o AS (
  SELECT province_name, Nombre, unnest(Data) AS d FROM classified JOIN tourism_series USING (COD, Nombre)
  WHERE province_name IS NOT NULL
), k AS (
  SELECT province_name, metric, d.Anyo AS year, CAST(replace(d.T3_Periodo, 'M', '') AS INTEGER) AS month,
         max(CASE WHEN contains(Nombre, word || '. Residentes en España.') THEN CAST(d.Valor AS DECIMAL(18,4)) END) AS domestic,
         max(CASE WHEN contains(Nombre, word || '. Residentes en el Extranjero.') THEN CAST(d.Valor AS DECIMAL(18,4)) END) AS abroad
  FROM o, (VALUES ('tourists', 'Viajeros'), ('overnight_stays', 'Pernoctaciones')) w(metric, word)
  WHERE d.Secreto IS NULL AND d.Valor IS NOT NULL AND d.Anyo >= 2019 AND d.Anyo NOT IN (2020, 2021)
  GROUP BY ALL
), t AS (
  SELECT province_name, year, month, avg(avg_temp) AS temp FROM weather GROUP BY ALL
)
SELECT province_name, metric, count(*) AS months, CAST(sum(domestic) AS DOUBLE) AS domestic_total,
       CAST(sum(abroad) AS DOUBLE) AS foreign_total,
       CASE WHEN sum(domestic) + sum(abroad) <> 0
            THEN 100 * CAST(sum(abroad) AS DOUBLE) / CAST(sum(domestic) + sum(abroad) AS DOUBLE) END AS foreign_pct,
       CASE WHEN min(domestic) < max(domestic) AND min(temp) < max(temp) THEN corr(temp, CAST(domestic AS DOUBLE)) END AS domestic_correlation,
       CASE WHEN min(abroad) < max(abroad) AND min(temp) < max(temp) THEN corr(temp, CAST(abroad AS DOUBLE)) END AS foreign_correlation
FROM k JOIN t USING (province_name, year, month)
WHERE domestic IS NOT NULL AND abroad IS NOT NULL AND temp IS NOT NULL
GROUP BY province_name, metric HAVING count(*) >= 13
