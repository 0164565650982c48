WITH marked AS (
    SELECT business_id, review_date, user_id IN (SELECT user_id FROM kept_users WHERE is_elite) AS is_elite
    FROM kept_reviews SEMI JOIN kept_businesses USING (business_id)
)
SELECT business_id, count(*) FILTER (is_elite) AS elite_reviews, count(*) FILTER (NOT is_elite) AS ordinary_reviews,
       first_elite_date,
       count(*) FILTER (NOT is_elite AND first_elite_date - review_date BETWEEN 1 AND 90) AS reviews_before,
       count(*) FILTER (NOT is_elite AND review_date - first_elite_date BETWEEN 1 AND 90) AS reviews_after
FROM marked
JOIN (SELECT business_id, min(review_date) AS first_elite_date FROM marked WHERE is_elite GROUP BY ALL)
USING (business_id)
GROUP BY ALL
