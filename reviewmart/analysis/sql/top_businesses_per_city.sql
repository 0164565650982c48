SELECT state, city,
       row_number() OVER (PARTITION BY state, city ORDER BY avg(stars) DESC, count(*) DESC, business_id) AS position,
       business_id, count(*) AS total_reviews, avg(stars) AS avg_rating
FROM kept_reviews JOIN (SELECT DISTINCT business_id, state, city FROM kept_businesses) USING (business_id)
GROUP BY state, city, business_id HAVING count(*) >= 5 AND count(stars) > 0 QUALIFY position <= 5
