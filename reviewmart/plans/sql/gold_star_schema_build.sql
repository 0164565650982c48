SELECT 'dim_state_mapping' AS table_name, count(*) AS row_count FROM kept_states
UNION ALL SELECT 'dim_category', count(*) FROM numbered_categories
UNION ALL SELECT 'bridge_business_category', count(*) FROM (SELECT unnest(category_names) FROM kept_businesses)
UNION ALL SELECT 'dim_business_data', count(*) FROM business_rows
UNION ALL SELECT 'dim_user', count(*) FROM user_rows
UNION ALL SELECT 'fact_business_data', count(*) FROM business_facts
UNION ALL SELECT 'fact_user_metrics', count(*) FROM kept_users
UNION ALL SELECT 'fact_review', count(*) FROM kept_reviews
UNION ALL SELECT 'vw_business_performance_summary', count(*)
          FROM business_rows SEMI JOIN kept_reviews USING (business_id)
