SELECT user_id, count(*) AS row_count
FROM raw_users WHERE review_count IS NOT NULL AND member_since > '2020-01-01'
GROUP BY user_id HAVING row_count >= 2
