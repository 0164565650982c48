SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_rating, sum(useful)::BIGINT AS total_useful_votes
FROM current_reviews GROUP BY business_id
