SELECT review_id, user_id, business_id, stars, useful, funny, cool, text AS review_text,
       review_date, review_year, review_yearmonth
FROM valid_reviews WHERE origin = 'export' AND review_year >= 2020
