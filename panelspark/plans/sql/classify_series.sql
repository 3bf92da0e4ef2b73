SELECT * FROM classified
