SELECT b.*, count(*) AS total_reviews, avg(stars) AS avg_rating, sum(useful)::BIGINT AS total_useful_votes
FROM (SELECT DISTINCT business_id, name, city, state FROM counted_businesses WHERE origin = 'export') b
JOIN valid_reviews USING (business_id)
WHERE origin = 'export' AND review_year >= 2020
GROUP BY ALL
