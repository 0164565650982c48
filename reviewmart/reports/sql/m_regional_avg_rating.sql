SELECT region_name, category_name, count(*) AS business_count, avg(rating) AS avg_rating
FROM business_regions JOIN business_categories USING (business_id) JOIN business_facts USING (business_id)
GROUP BY ALL
