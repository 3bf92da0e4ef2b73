WITH c AS (
  SELECT 'stage_climate' AS model, 'station_id' AS "column", 'not_null' AS "check", (SELECT count(*) FROM staged_climate WHERE station_id IS NULL) AS failures
  UNION ALL SELECT 'stage_climate', 'year', 'not_null', (SELECT count(*) FROM staged_climate WHERE year IS NULL)
  UNION ALL SELECT 'stage_climate', 'month', 'not_null', (SELECT count(*) FROM staged_climate WHERE month IS NULL)
  UNION ALL SELECT 'stage_climate', 'month', 'accepted_values', (SELECT count(*) FROM staged_climate WHERE month NOT BETWEEN 1 AND 12)
  UNION ALL SELECT 'stage_tourism', 'province_name', 'not_null', (SELECT count(*) FROM staged_tourism WHERE province_name IS NULL)
  UNION ALL SELECT 'stage_tourism', 'metric', 'not_null', (SELECT count(*) FROM staged_tourism WHERE metric IS NULL)
  UNION ALL SELECT 'stage_tourism', 'metric', 'accepted_values', (SELECT count(*) FROM staged_tourism WHERE metric NOT IN ('viajeros', 'pernoctaciones'))
  UNION ALL SELECT 'stage_tourism', 'year', 'not_null', (SELECT count(*) FROM staged_tourism WHERE year IS NULL)
  UNION ALL SELECT 'stage_tourism', 'month', 'not_null', (SELECT count(*) FROM staged_tourism WHERE month IS NULL)
  UNION ALL SELECT 'stage_tourism', 'value', 'not_null', (SELECT count(*) FROM staged_tourism WHERE value IS NULL)
  UNION ALL SELECT 'build_panel', 'province_name', 'not_null', (SELECT count(*) FROM panel WHERE province_name IS NULL)
  UNION ALL SELECT 'build_panel', 'year', 'not_null', (SELECT count(*) FROM panel WHERE year IS NULL)
  UNION ALL SELECT 'build_panel', 'month', 'not_null', (SELECT count(*) FROM panel WHERE month IS NULL)
  UNION ALL SELECT 'build_panel', 'month', 'accepted_values', (SELECT count(*) FROM panel WHERE month NOT BETWEEN 1 AND 12)
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
