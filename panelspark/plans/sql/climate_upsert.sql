-- Staged weather rows, each with the landing time of its file (one file per station-year).
WITH r AS (
  SELECT raw.*, f.modified AS landed_at, TRY_CAST(split_part(fecha, '-', 1) AS INTEGER) AS y,
         TRY_CAST(split_part(fecha, '-', 2) AS INTEGER) AS m
  FROM raw_climate raw JOIN climate_files f ON f.path = raw.source_file
)
SELECT indicativo AS station_id, y AS year, m AS month,
       CAST(tm_mes AS DECIMAL(18,4)) AS avg_temp, CAST(tm_max AS DECIMAL(18,4)) AS avg_max_temp,
       CAST(tm_min AS DECIMAL(18,4)) AS avg_min_temp, CAST(p_mes AS DECIMAL(18,4)) AS precipitation,
       CAST(e AS DECIMAL(18,4)) AS sunshine_hours, CAST(n_des AS INTEGER) AS sunny_days,
       CAST(n_cub AS INTEGER) AS cloudy_days, CAST(hr AS DECIMAL(18,4)) AS humidity,
       CAST(w_med AS DECIMAL(18,4)) AS avg_wind, landed_at
FROM r WHERE m BETWEEN 1 AND 12 AND y >= 2019
