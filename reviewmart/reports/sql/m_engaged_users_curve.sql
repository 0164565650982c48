SELECT threshold,
       (SELECT nullif(count(DISTINCT user_id), 0)
        FROM kept_reviews SEMI JOIN kept_users USING (user_id) WHERE stars >= threshold) AS engaged_users
FROM generate_series(1, 5) t(threshold)
