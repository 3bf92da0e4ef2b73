SELECT * FROM staged_tourism
