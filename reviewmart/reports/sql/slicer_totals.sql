SELECT grouping(review_year) = 1 AS all_years, grouping(stars) = 1 AS all_stars, review_year, stars,
       count(*) AS review_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT business_id) AS reviewed_businesses
FROM kept_reviews GROUP BY CUBE (review_year, stars) HAVING count(*) > 0
