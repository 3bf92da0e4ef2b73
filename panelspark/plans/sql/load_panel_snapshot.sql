SELECT *, make_date(year, month, 1) AS date FROM panel
