-- (load time, series) groups holding repeated rows; NULLs compare equal.
WITH d AS (SELECT *, count(*) AS copies FROM tourism_loads GROUP BY ALL)
SELECT extracted_at, serie_name, min(provincia) AS provincia, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS distinct_rows, CAST(sum(copies) AS BIGINT) - count(*) AS duplicate_rows
FROM d GROUP BY extracted_at, serie_name HAVING sum(copies) > count(*)
