SELECT region_name, review_year, count(*) AS review_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT business_id) AS reviewed_businesses, avg(stars) AS avg_stars,
       count(*) FILTER (stars >= 4) / count(*) AS high_share
FROM kept_reviews JOIN business_regions USING (business_id) GROUP BY ALL
