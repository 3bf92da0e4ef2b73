WITH r AS (
  SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, province) AS t,
            row_number() OVER (ORDER BY correlation ASC NULLS LAST, province) AS b FROM correlation
)
SELECT 'top' AS side, CAST(t AS INTEGER) AS position, province, ccaa, correlation FROM r WHERE t <= 5
UNION ALL
SELECT 'bottom', CAST(b AS INTEGER), province, ccaa, correlation FROM r WHERE b <= 5
