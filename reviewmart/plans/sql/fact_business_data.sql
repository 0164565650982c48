SELECT business_id, rating AS stars, volume AS review_count, DATE '2024-01-01' AS create_date FROM business_facts
