SELECT *, CAST(row_number() OVER (ORDER BY correlation ASC NULLS LAST, province) AS INTEGER) AS rank FROM correlation
