WITH m AS (
  SELECT province_name, ccaa, year, CAST(avg_temp AS DOUBLE) AS x, 'tourists' AS metric, tourists AS v FROM panel
  UNION ALL SELECT province_name, ccaa, year, CAST(avg_temp AS DOUBLE), 'overnight_stays', overnight_stays FROM panel
), s AS (
  SELECT m.*, e.exclude_shock FROM m CROSS JOIN (SELECT true AS exclude_shock UNION ALL SELECT false) e
  WHERE NOT (e.exclude_shock AND year IN (2020, 2021)) AND x IS NOT NULL AND v IS NOT NULL
)
SELECT metric, exclude_shock, province_name AS province, min(ccaa) AS ccaa,
       CASE WHEN min(x) < max(x) AND min(CAST(v AS DOUBLE)) < max(CAST(v AS DOUBLE))
            THEN greatest(-1.0, least(1.0, corr(x, CAST(v AS DOUBLE)))) END AS correlation,
       CAST(sum(v) AS DOUBLE) AS total_volume, count(*) AS pairs
FROM s GROUP BY metric, exclude_shock, province_name HAVING count(*) >= 13
