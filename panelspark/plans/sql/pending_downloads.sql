-- Mapped station-years without a non-empty landed file, matched by file name only.
WITH units AS (
  SELECT station_id, CAST(unnest(range(2019, 2026)) AS INTEGER) AS year
  FROM (SELECT DISTINCT station_id FROM province_map WHERE station_id IS NOT NULL)
), landed AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM climate_files WHERE length > 0
)
SELECT station_id, year FROM units
WHERE 'climate_' || station_id || '_' || year || '.json' NOT IN (SELECT name FROM landed)
