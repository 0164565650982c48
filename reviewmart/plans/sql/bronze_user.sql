SELECT * FROM exported_users WHERE member_since > '2020-01-01'
