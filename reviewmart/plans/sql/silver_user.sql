SELECT * FROM raw_users WHERE member_since > '2020-01-01' AND review_count IS NOT NULL
