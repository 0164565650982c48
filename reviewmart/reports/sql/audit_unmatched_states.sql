SELECT state, count(DISTINCT business_id) AS business_count, sum(review_count)::BIGINT AS review_volume
FROM kept_businesses WHERE region_name IS NULL GROUP BY state
