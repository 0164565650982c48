SELECT user_id, review_count, average_stars, COLUMNS('^(useful|funny|cool)$') AS '\1_votes', fans,
       compliment_total, friends_count, is_elite, len(string_split(elite, ',')) AS elite_year_count,
       DATE '2024-01-01' AS create_date
FROM kept_users
