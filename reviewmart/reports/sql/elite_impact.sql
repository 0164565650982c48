SELECT is_elite, count(*) AS review_count, count(DISTINCT user_id) AS active_users, avg(stars) AS avg_stars,
       sum(useful)::BIGINT AS useful_votes
FROM kept_reviews
LEFT JOIN (SELECT user_id, bool_or(is_elite) AS is_elite FROM kept_users GROUP BY user_id) USING (user_id)
GROUP BY is_elite
