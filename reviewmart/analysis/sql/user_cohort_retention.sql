WITH cohorts AS (
    SELECT user_id, min(review_date) AS first_date, min(review_yearmonth) AS cohort,
           count(*) OVER (PARTITION BY min(review_yearmonth)) AS cohort_size
    FROM kept_reviews GROUP BY user_id
)
SELECT cohort, date_diff('month', first_date, review_date) AS months_later, count(DISTINCT user_id) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM kept_reviews JOIN cohorts USING (user_id) GROUP BY cohort, months_later, cohort_size
