SELECT review_year, review_yearmonth, count(*) AS review_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (reviewed_at = first_at) AS new_users, avg(stars) AS avg_stars
FROM (SELECT *, min(reviewed_at) OVER (PARTITION BY user_id) AS first_at FROM kept_reviews) GROUP BY ALL
