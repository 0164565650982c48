SELECT state, category_name, sum(volume)::BIGINT AS review_volume,
       nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated_pct,
       high_rated_pct * least(1, review_volume / 1000) AS weighted_score
FROM (SELECT DISTINCT business_id, state FROM kept_businesses)
JOIN business_categories USING (business_id) JOIN business_facts USING (business_id)
GROUP BY state, category_name
