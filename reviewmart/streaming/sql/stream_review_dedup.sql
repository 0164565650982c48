SELECT DISTINCT change_id, review_id, business_id, stars, changed_at,
       arrived_at > changed_at + INTERVAL 24 HOUR AS is_late
FROM review_feed
