WITH newest AS (
    SELECT * FROM (SELECT * FROM valid_reviews ANTI JOIN review_feed USING (review_id) WHERE origin = 'landed'
                   UNION ALL SELECT * FROM valid_reviews WHERE origin = 'latest change')
    SEMI JOIN kept_businesses USING (business_id) WHERE review_year >= 2018),
best AS (
    SELECT business_id, review_id AS top_review_id FROM newest GROUP BY business_id, review_id
    HAVING max(useful) >= 1
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY max(useful) DESC, max(reviewed_at) DESC, review_id) = 1)
SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_rating,
       sum(useful)::BIGINT AS total_useful_votes, top_review_id
FROM newest LEFT JOIN best USING (business_id) GROUP BY ALL
