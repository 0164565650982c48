SELECT category_name, count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) AS users_reviewed
FROM kept_reviews JOIN business_categories USING (business_id) GROUP BY ALL
