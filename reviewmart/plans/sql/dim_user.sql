SELECT * FROM user_rows
