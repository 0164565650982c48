WITH gaps AS (
    SELECT *, reviewed_at - lag(reviewed_at) OVER (PARTITION BY user_id ORDER BY reviewed_at) AS gap FROM kept_reviews
)
SELECT user_id, min(reviewed_at) AS first_at, max(reviewed_at) AS last_at,
       count(DISTINCT review_id) AS reviews, count(DISTINCT business_id) AS businesses
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY reviewed_at) AS session
      FROM gaps)
GROUP BY user_id, session HAVING reviews >= 2
