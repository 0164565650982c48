SELECT table_name, key_value, count(*) AS row_count
FROM (SELECT 'dim_business_data' AS table_name, business_id AS key_value FROM business_rows
      UNION ALL SELECT 'dim_user', user_id FROM user_rows)
GROUP BY ALL HAVING row_count >= 2
