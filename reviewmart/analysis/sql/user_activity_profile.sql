WITH ordered AS (
    SELECT *, nullif(review_date - lag(review_date) OVER (PARTITION BY user_id ORDER BY review_date), 0) AS gap,
           review_year * 12 + month(review_date)
               - dense_rank() OVER (PARTITION BY user_id ORDER BY review_yearmonth) AS run
    FROM kept_reviews
)
SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS businesses,
       min(review_date) AS first_date, max(review_date) AS last_date, max(gap) AS longest_gap_days,
       max(streak) AS longest_month_streak
FROM (SELECT *, count(DISTINCT review_yearmonth) OVER (PARTITION BY user_id, run) AS streak FROM ordered)
GROUP BY user_id
