SELECT year, metric,
       CASE GROUPING(ccaa, province_name) WHEN 0 THEN 'province' WHEN 1 THEN 'region' ELSE 'country' END AS level,
       ccaa, province_name, CAST(sum(total) AS DECIMAL(28,4)) AS total,
       CASE WHEN GROUPING(ccaa, province_name) = 0 THEN max(avg_temp)
            WHEN sum(CASE WHEN avg_temp IS NOT NULL THEN CAST(total AS DOUBLE) END) <> 0
            THEN sum(CASE WHEN avg_temp IS NOT NULL THEN CAST(total AS DOUBLE) * avg_temp END)
                 / sum(CASE WHEN avg_temp IS NOT NULL THEN CAST(total AS DOUBLE) END) END AS temperature
FROM summary
GROUP BY GROUPING SETS ((year, metric, ccaa, province_name), (year, metric, ccaa), (year, metric))
