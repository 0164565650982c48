WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY category_name) AS size FROM business_categories WHERE category_name <> ''
)
SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS business_count,
       count(*) * (SELECT count(DISTINCT business_id) FROM named) / any_value(a.size * b.size) AS lift
FROM named a JOIN named b ON a.business_id = b.business_id AND a.category_name < b.category_name
GROUP BY 1, 2
