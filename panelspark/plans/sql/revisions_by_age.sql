-- Earlier values of each series' monthly figures against the latest, by age of the figure.
WITH s AS (
  SELECT DISTINCT serie_name, metric, CAST(year AS INTEGER) AS year, CAST(replace(month, 'M', '') AS INTEGER) AS month,
         CAST(value AS DECIMAL(18,4)) AS value, extracted_at
  FROM tourism_loads WHERE secret IS NULL AND value IS NOT NULL AND year >= 2019
), f AS (
  SELECT serie_name, metric, year, month, max(extracted_at) AS last_at FROM s GROUP BY ALL
), l AS (
  SELECT serie_name, metric, year, month, last_at, max(value) AS final
  FROM f JOIN s USING (serie_name, metric, year, month) WHERE extracted_at = last_at GROUP BY ALL
), c AS (
  SELECT metric, CAST(12 * (year(extracted_at) - year) + month(extracted_at) - month AS INTEGER) AS age,
         100 * (CAST(final AS DOUBLE) - CAST(value AS DOUBLE)) / CAST(value AS DOUBLE) AS change, final <> value AS revised
  FROM s JOIN l USING (serie_name, metric, year, month) WHERE extracted_at < last_at AND value <> 0
)
SELECT metric, age, count(*) AS compared, avg(change) AS mean_change_pct, avg(abs(change)) AS mean_abs_change_pct,
       100.0 * avg(CAST(revised AS INTEGER)) AS revised_pct
FROM c GROUP BY metric, age
