SELECT user_id, review_count, average_stars, fans, compliment_total, friends_count, is_elite,
       coalesce(changed_at::DATE, DATE '2024-01-01') AS create_date
FROM counted_users u
WHERE origin = 'latest change' OR NOT EXISTS (SELECT * FROM user_feed f WHERE f.user_id = u.user_id)
