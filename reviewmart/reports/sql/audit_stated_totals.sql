SELECT business_id, review_count AS stated_count, count(review_id) AS observed_count,
       stars AS stated_rating, avg(given) AS observed_rating,
       concat_ws(' and ',
           CASE WHEN greatest(stated_count, observed_count) > 2 * least(stated_count, observed_count)
                 AND abs(stated_count - observed_count) >= 10 THEN 'count' END,
           CASE WHEN count(given) >= 10 AND abs(stated_rating - observed_rating) > 1 THEN 'rating' END) AS reason
FROM (SELECT DISTINCT business_id, review_count, stars FROM kept_businesses)
LEFT JOIN (SELECT business_id, review_id, max(stars) AS given FROM raw_reviews
           WHERE review_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL) USING (business_id)
GROUP BY business_id, review_count, stars
HAVING reason <> ''
