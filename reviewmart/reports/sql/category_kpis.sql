SELECT category_name, count(*) AS business_count, avg(rating) AS avg_rating, sum(volume)::BIGINT AS review_volume,
       nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated_pct,
       high_rated_pct * least(1, review_volume / 1000) AS weighted_score
FROM business_categories JOIN business_facts USING (business_id) GROUP BY category_name
