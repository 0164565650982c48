SELECT nullif(count(*), 0) AS business_count, avg(rating) AS avg_rating, sum(volume)::BIGINT AS review_volume,
       nullif(count(*) FILTER (rating >= 4), 0) / business_count AS high_rated_pct,
       high_rated_pct * least(1, review_volume / 1000) AS weighted_score,
       (SELECT nullif(count(*), 0) FROM kept_reviews) AS review_count,
       (SELECT nullif(count(DISTINCT user_id), 0) FROM kept_reviews) AS active_users,
       (SELECT nullif(count(DISTINCT user_id), 0) FROM kept_reviews) AS users_reviewed,
       (SELECT nullif(count(DISTINCT user_id), 0)
        FROM kept_reviews SEMI JOIN kept_users USING (user_id) WHERE stars >= 4) AS engaged_users
FROM business_facts
