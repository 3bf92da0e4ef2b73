-- Largest value against the value of the latest load, per province, metric and month.
WITH s AS (SELECT *, max(extracted_at) OVER (PARTITION BY province_name, metric, year, month) AS latest FROM staged_tourism)
SELECT province_name, metric, year, month, count(DISTINCT extracted_at) AS loads, count(*) AS rows,
       max(value) AS max_value, max(latest) AS latest_at,
       max(CASE WHEN extracted_at = latest THEN value END) AS latest_value,
       max(value) = max(CASE WHEN extracted_at = latest THEN value END) AS max_is_latest
FROM s GROUP BY province_name, metric, year, month
