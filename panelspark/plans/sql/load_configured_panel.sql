SELECT *, make_date(year, month, 1) AS date, 'snapshot' AS source FROM panel
