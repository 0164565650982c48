SELECT review_id, user_id, business_id, stars, useful, funny, cool, text AS review_text,
       review_date, review_year, review_yearmonth, coalesce(changed_at::DATE, DATE '2024-01-01') AS create_date
FROM current_reviews
