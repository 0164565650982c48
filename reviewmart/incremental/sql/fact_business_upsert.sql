SELECT business_id, rating AS stars, volume AS review_count, DATE '2024-01-01' AS create_date
FROM business_facts ANTI JOIN business_feed USING (business_id)
UNION ALL
SELECT business_id, stars, review_count, changed_at::DATE
FROM (SELECT * FROM business_feed
      QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE is_open = 1 AND business_id IS NOT NULL AND review_count IS NOT NULL
