SELECT business_id, count(*) AS row_count FROM kept_reviews GROUP BY business_id HAVING row_count >= 2
