SELECT 'fact_business_data' AS table_name, count(*) AS row_count, count(*) AS distinct_keys,
       coalesce(sum(volume), 0)::BIGINT AS control_total
FROM business_facts
UNION ALL
SELECT 'fact_user_metrics', count(*), count(DISTINCT user_id), coalesce(sum(review_count), 0)::BIGINT FROM kept_users
UNION ALL
SELECT 'fact_review', count(*), count(DISTINCT review_id), coalesce(sum(useful), 0)::BIGINT FROM kept_reviews
