WITH s AS (SELECT * FROM summary WHERE metric = 'tourists' AND avg_temp IS NOT NULL),
h AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_temp DESC, ccaa, province_name) AS rh,
             row_number() OVER (PARTITION BY year ORDER BY avg_temp ASC, ccaa, province_name) AS rc FROM s)
SELECT a.year, a.province_name AS hottest_province, a.ccaa AS hottest_ccaa, a.avg_temp AS hottest_temp,
       b.province_name AS coldest_province, b.ccaa AS coldest_ccaa, b.avg_temp AS coldest_temp
FROM h a JOIN h b ON a.year = b.year AND a.rh = 1 AND b.rc = 1
