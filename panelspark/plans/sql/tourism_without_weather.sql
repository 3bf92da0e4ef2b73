SELECT d.province_name, d.year, d.month, d.tourists, d.overnight_stays,
       CASE WHEN d.province_name IN (SELECT province_name FROM province_map WHERE province_name IS NOT NULL)
            THEN 'no_weather_month' ELSE 'province_unmapped' END AS reason
FROM demand d
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.province_name = d.province_name AND w.year = d.year AND w.month = d.month)
