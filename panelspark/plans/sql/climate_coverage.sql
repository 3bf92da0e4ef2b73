-- State and month coverage of each mapped station-year's landed file.
WITH units AS (
  SELECT station_id, CAST(unnest(range(2019, 2026)) AS INTEGER) AS year
  FROM (SELECT DISTINCT station_id FROM province_map WHERE station_id IS NOT NULL)
), files AS (
  SELECT regexp_extract(path, '[^/]*$') AS name, path, file_state FROM landed_files
), recs AS (
  SELECT regexp_extract(source_file, '[^/]*$') AS name,
         TRY_CAST(split_part(fecha, '-', 1) AS INTEGER) AS y, TRY_CAST(split_part(fecha, '-', 2) AS INTEGER) AS m, tm_mes
  FROM raw_climate
)
SELECT u.station_id, u.year, coalesce(f.file_state, 'missing') AS file_state,
       CAST(count(DISTINCT CASE WHEN r.y = u.year AND r.m BETWEEN 1 AND 12 THEN r.m END) AS INTEGER) AS months,
       CAST(count(DISTINCT CASE WHEN r.y = u.year AND r.m BETWEEN 1 AND 12 AND r.tm_mes IS NOT NULL THEN r.m END) AS INTEGER) AS months_with_temp
FROM units u
LEFT JOIN files f ON f.name = 'climate_' || u.station_id || '_' || u.year || '.json'
LEFT JOIN recs r ON r.name = f.name
GROUP BY u.station_id, u.year, f.file_state
