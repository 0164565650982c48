SELECT review_yearmonth,
       nullif(count(*) FILTER (stars IN (1, 2)), 0) AS review_count,
       nullif(count(DISTINCT user_id) FILTER (stars IN (1, 2)), 0) AS active_users,
       nullif(count(DISTINCT user_id) FILTER (stars >= 4 AND user_id IN (SELECT user_id FROM kept_users)), 0)
           AS engaged_users
FROM kept_reviews WHERE review_year IN (2021, 2022) GROUP BY review_yearmonth
