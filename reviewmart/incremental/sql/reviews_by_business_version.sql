SELECT v.* EXCLUDE (is_current), count(*) AS review_count, avg(r.stars) AS avg_stars
FROM (SELECT * FROM review_feed
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1) r
JOIN business_versions v
  ON v.business_id = r.business_id
 AND coalesce(r.changed_at >= v.valid_from, true) AND coalesce(r.changed_at < v.valid_to, true)
WHERE r.review_id IS NOT NULL AND r.user_id IS NOT NULL
GROUP BY ALL
