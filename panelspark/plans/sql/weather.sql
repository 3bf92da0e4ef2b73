-- Mapped weather with missing temperatures filled by the province's calendar-month mean.
SELECT province_name, ccaa, year, month,
       coalesce(avg_temp, CAST(round(sum(avg_temp) OVER w / count(avg_temp) OVER w, 8) AS DECIMAL(22,8))) AS avg_temp,
       coalesce(avg_max_temp, CAST(round(sum(avg_max_temp) OVER w / count(avg_max_temp) OVER w, 8) AS DECIMAL(22,8))) AS avg_max_temp,
       coalesce(avg_min_temp, CAST(round(sum(avg_min_temp) OVER w / count(avg_min_temp) OVER w, 8) AS DECIMAL(22,8))) AS avg_min_temp,
       precipitation, sunshine_hours, sunny_days, cloudy_days, humidity, avg_wind,
       avg_temp AS avg_temp_staged, avg_max_temp AS avg_max_temp_staged, avg_min_temp AS avg_min_temp_staged
FROM mapped_weather WINDOW w AS (PARTITION BY province_name, month)
