-- Typed demand rows of every load; suppressed, missing and early values dropped.
SELECT provincia AS province_name, metric, CAST(year AS INTEGER) AS year,
       CAST(replace(month, 'M', '') AS INTEGER) AS month, CAST(value AS DECIMAL(18,4)) AS value, extracted_at
FROM tourism_loads WHERE secret IS NULL AND value IS NOT NULL AND year >= 2019
