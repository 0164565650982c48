WITH memberships AS (
    SELECT 'city' AS level, region_name, state, city, business_id FROM kept_businesses
    UNION SELECT 'state', region_name, state, NULL, business_id FROM kept_businesses
    UNION SELECT 'region', region_name, NULL, NULL, business_id FROM kept_businesses
    UNION SELECT 'total', NULL, NULL, NULL, business_id FROM kept_businesses
)
SELECT level, region_name, state, city, count(*) AS business_count, avg(rating) AS avg_rating,
       sum(volume)::BIGINT AS review_volume,
       nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated_pct,
       high_rated_pct * least(1, review_volume / 1000) AS weighted_score
FROM memberships JOIN business_facts USING (business_id) GROUP BY level, region_name, state, city
