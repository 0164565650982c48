SELECT region_name,
       row_number() OVER (PARTITION BY region_name ORDER BY sum(volume) DESC, category_name) AS position,
       category_name, sum(volume)::BIGINT AS review_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY region_name), 0) AS share
FROM business_regions JOIN business_categories USING (business_id) JOIN business_facts USING (business_id)
GROUP BY region_name, category_name QUALIFY position <= 10
