SELECT * FROM business_rows
