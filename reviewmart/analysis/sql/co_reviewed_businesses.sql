WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM kept_reviews SEMI JOIN kept_businesses USING (business_id))
)
SELECT a.business_id,
       row_number() OVER (PARTITION BY a.business_id ORDER BY count(*) DESC, b.business_id) AS position,
       b.business_id AS other_business_id, count(*) AS shared_users,
       count(*) / (any_value(a.size + b.size) - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, b.business_id HAVING count(*) >= 3 QUALIFY position <= 5
