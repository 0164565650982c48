SELECT source, arrived_at::DATE AS arrival_date, count(DISTINCT change_id) AS changes,
       count(*) - count(DISTINCT change_id) AS repeated_deliveries,
       count(DISTINCT change_id) FILTER (arrived_at > changed_at + INTERVAL 24 HOUR) AS late_changes,
       max(trunc(epoch(arrived_at - changed_at)))::BIGINT AS longest_delay_seconds
FROM (SELECT 'business' AS source, change_id, changed_at, arrived_at FROM business_feed
      UNION ALL SELECT 'review', change_id, changed_at, arrived_at FROM review_feed
      UNION ALL SELECT 'user', change_id, changed_at, arrived_at FROM user_feed)
GROUP BY ALL
