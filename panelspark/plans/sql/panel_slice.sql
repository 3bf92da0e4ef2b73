SELECT province_name, ccaa, year, month, avg_temp, tourists AS value
FROM panel WHERE year = (SELECT max(year) FROM panel)
