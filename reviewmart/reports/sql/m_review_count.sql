SELECT state, city, review_year, count(*) AS review_count
FROM kept_reviews LEFT JOIN (SELECT DISTINCT business_id, state, city FROM kept_businesses) USING (business_id)
GROUP BY ALL
