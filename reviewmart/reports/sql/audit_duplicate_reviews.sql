SELECT review_id, count(*) AS row_count,
       count(DISTINCT (user_id, business_id, stars, date, text, useful, funny, cool)) AS versions
FROM kept_reviews GROUP BY review_id HAVING row_count >= 2
