-- Largest value of each metric per province and month.
SELECT province_name, year, month,
       max(CASE WHEN metric = 'viajeros' THEN value END) AS tourists,
       max(CASE WHEN metric = 'pernoctaciones' THEN value END) AS overnight_stays
FROM staged_tourism GROUP BY province_name, year, month
