WITH deleted AS (
    SELECT source, id
    FROM (SELECT source, document_id AS id, changed_at, change_id, true AS is_delete FROM delete_feed
          UNION ALL SELECT 'business', business_id, changed_at, change_id, false FROM business_feed
          UNION ALL SELECT 'review', review_id, changed_at, change_id, false FROM review_feed
          UNION ALL SELECT 'user', user_id, changed_at, change_id, false FROM user_feed)
    GROUP BY ALL HAVING arg_max(is_delete, (changed_at, change_id))),
merged AS (
    SELECT 'business' AS source, business_id AS id, volume AS amount
    FROM business_facts ANTI JOIN business_feed USING (business_id)
    UNION ALL SELECT 'business', business_id, review_count
    FROM (SELECT * FROM business_feed
          QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) = 1)
    WHERE is_open = 1 AND business_id IS NOT NULL AND review_count IS NOT NULL
    UNION ALL SELECT 'user', user_id, review_count FROM kept_users ANTI JOIN user_feed USING (user_id)
    UNION ALL SELECT 'user', user_id, review_count FROM counted_users WHERE origin = 'latest change'
    UNION ALL SELECT 'review', review_id, useful FROM current_reviews)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_keys,
       coalesce(sum(amount), 0)::BIGINT AS control_total
FROM (VALUES ('business', 'fact_business_data'), ('user', 'fact_user_metrics'), ('review', 'fact_review'))
     facts(source, table_name)
LEFT JOIN (SELECT * FROM merged ANTI JOIN deleted USING (source, id)) USING (source)
GROUP BY ALL
