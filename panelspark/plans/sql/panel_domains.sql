WITH y AS (SELECT DISTINCT year FROM panel WHERE year IS NOT NULL),
p AS (SELECT DISTINCT province_name FROM panel WHERE province_name IS NOT NULL)
SELECT 'year' AS kind, CAST(year AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position,
       year = (SELECT max(year) FROM y) AS is_default FROM y
UNION ALL
SELECT 'province', province_name, CAST(row_number() OVER (ORDER BY province_name) AS INTEGER), false FROM p
