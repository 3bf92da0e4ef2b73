-- One line per load of the raw demand table.
WITH d AS (SELECT *, count(*) AS copies FROM tourism_loads GROUP BY ALL),
agg AS (
  SELECT extracted_at, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
         count(DISTINCT provincia) AS provinces, count(DISTINCT serie_name) AS series,
         min(year * 100 + CAST(replace(month, 'M', '') AS INTEGER)) AS lo,
         max(year * 100 + CAST(replace(month, 'M', '') AS INTEGER)) AS hi,
         CAST(sum(CASE WHEN value IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_values,
         CAST(sum(CASE WHEN secret IS NOT NULL THEN copies ELSE 0 END) AS BIGINT) AS suppressed
  FROM d GROUP BY extracted_at
)
SELECT extracted_at, rows, distinct_rows, rows > distinct_rows AS repeated, provinces, series,
       CAST(lo // 100 AS VARCHAR) || '-' || lpad(CAST(lo % 100 AS VARCHAR), 2, '0') AS first_month,
       CAST(hi // 100 AS VARCHAR) || '-' || lpad(CAST(hi % 100 AS VARCHAR), 2, '0') AS last_month,
       null_values, suppressed
FROM agg
