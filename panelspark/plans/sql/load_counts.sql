-- Rows each step of one ingestion and export run handles.
WITH n AS (
  SELECT (SELECT count(*) FROM raw_climate) AS climate,
         (SELECT coalesce(sum(observations), 0) FROM classified WHERE outcome = 'kept') AS tourism,
         (SELECT count(*) FROM panel) AS panel
)
SELECT 'ingest_climate' AS job, 'extracted' AS step, CAST(climate AS BIGINT) AS rows FROM n
UNION ALL SELECT 'ingest_climate', 'loaded', CAST(climate AS BIGINT) FROM n
UNION ALL SELECT 'ingest_tourism', 'extracted', CAST(tourism AS BIGINT) FROM n
UNION ALL SELECT 'ingest_tourism', 'loaded', CAST(tourism AS BIGINT) FROM n
UNION ALL SELECT 'export_panel_snapshot', 'exported', CAST(panel AS BIGINT) FROM n
