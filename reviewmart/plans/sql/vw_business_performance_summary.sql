SELECT business_rows.*, count(*) AS total_reviews, avg(stars) AS avg_rating, sum(useful)::BIGINT AS total_useful_votes
FROM business_rows JOIN kept_reviews USING (business_id) GROUP BY ALL
