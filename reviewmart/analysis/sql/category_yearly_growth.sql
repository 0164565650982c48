WITH years AS (
    SELECT category_name, review_year, count(*) AS review_count, avg(stars) AS avg_stars
    FROM kept_reviews JOIN business_categories USING (business_id) GROUP BY ALL
)
SELECT y.*, coalesce(p.review_count, 0) AS previous_count,
       (y.review_count - p.review_count) / p.review_count AS growth
FROM years y LEFT JOIN years p ON p.category_name = y.category_name AND p.review_year = y.review_year - 1
