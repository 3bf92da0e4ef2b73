-- The province-by-month panel: imputed weather left-joined with demand, plus the stay ratio
-- rounded half away from zero with exact integer arithmetic.
SELECT w.* EXCLUDE (avg_temp_staged, avg_max_temp_staged, avg_min_temp_staged), d.tourists, d.overnight_stays,
       CASE WHEN d.tourists > 0 AND d.overnight_stays IS NOT NULL THEN
         CAST(CAST((2 * CAST(d.overnight_stays * 10000 AS HUGEINT) * 100 + CAST(d.tourists * 10000 AS HUGEINT))
              // (2 * CAST(d.tourists * 10000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) END AS avg_stay_days
FROM weather w LEFT JOIN demand d USING (province_name, year, month)
