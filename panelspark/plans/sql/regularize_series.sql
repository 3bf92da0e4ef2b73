SELECT * FROM regular
