SELECT state, city, count(DISTINCT business_id) AS business_count FROM kept_businesses GROUP BY ALL
