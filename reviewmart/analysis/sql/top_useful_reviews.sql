SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY useful DESC, reviewed_at DESC, review_id) AS position,
       review_id, useful, reviewed_at::DATE AS review_date
FROM (SELECT business_id, review_id, max(useful) AS useful, max(reviewed_at) AS reviewed_at
      FROM kept_reviews SEMI JOIN kept_businesses USING (business_id) GROUP BY ALL)
WHERE useful >= 1 QUALIFY position <= 3
