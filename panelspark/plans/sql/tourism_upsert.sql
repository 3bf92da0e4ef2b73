-- The curated demand table: per key the largest value over all loads, first and last load, loads.
SELECT province_name, metric, year, month, max(value) AS value, min(extracted_at) AS first_loaded,
       max(extracted_at) AS last_loaded, count(DISTINCT extracted_at) AS loads
FROM staged_tourism GROUP BY province_name, metric, year, month
