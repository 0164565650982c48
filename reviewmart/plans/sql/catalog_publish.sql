SELECT cutoff, table_name, table_name LIKE 'vw%' AS is_view, row_count
FROM (VALUES ('2022-01-01'), ('2020-01-01')) builds(cutoff), LATERAL (
    SELECT 'dim_state_mapping' AS table_name, count(*) AS row_count FROM kept_states
    UNION ALL SELECT 'dim_category', count(*) FROM numbered_categories
    UNION ALL SELECT 'bridge_business_category', count(*) FROM (SELECT unnest(category_names) FROM kept_businesses)
    UNION ALL SELECT 'dim_business_data', count(*) FROM business_rows
    UNION ALL SELECT 'fact_business_data', count(*) FROM business_facts
    UNION ALL SELECT 'dim_user', (SELECT count(DISTINCT (user_id, name, joined_on, elite, friends))
                                  FROM kept_users WHERE member_since > cutoff)
    UNION ALL SELECT 'fact_user_metrics', (SELECT count(*) FROM kept_users WHERE member_since > cutoff)
    UNION ALL SELECT 'fact_review', (SELECT count(*) FROM kept_reviews WHERE date > cutoff)
    UNION ALL SELECT 'vw_business_performance_summary', (
        SELECT count(*) FROM business_rows
        JOIN (SELECT business_id, max(date) AS latest FROM kept_reviews GROUP BY ALL) USING (business_id)
        WHERE latest > cutoff))
