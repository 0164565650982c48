SELECT CASE WHEN business_id IN (SELECT business_id FROM kept_businesses) THEN 'kept'
            WHEN business_id IN (SELECT business_id FROM raw_businesses) THEN 'filtered'
            ELSE 'unknown' END AS business_status,
       CASE WHEN user_id IN (SELECT user_id FROM kept_users) THEN 'kept'
            WHEN user_id IN (SELECT user_id FROM raw_users) THEN 'filtered'
            ELSE 'unknown' END AS user_status,
       count(*) AS review_count, count(*) / (SELECT count(*) FROM kept_reviews) AS share
FROM kept_reviews GROUP BY 1, 2
