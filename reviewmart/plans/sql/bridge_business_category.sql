SELECT business_id, category_id
FROM (SELECT business_id, unnest(category_names) AS category_name FROM kept_businesses)
JOIN numbered_categories USING (category_name)
