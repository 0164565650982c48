WITH current_businesses AS (
    SELECT business_id, stars, review_count, category_names
    FROM kept_businesses ANTI JOIN business_feed USING (business_id)
    UNION ALL
    SELECT DISTINCT business_id, stars, review_count, category_names
    FROM counted_businesses
    WHERE business_id IS NOT NULL AND change_id IN (
        SELECT first(change_id ORDER BY changed_at DESC, change_id DESC) FROM business_feed GROUP BY business_id)
),
current_users AS (
    SELECT user_id FROM kept_users ANTI JOIN user_feed USING (user_id)
    UNION SELECT user_id FROM counted_users WHERE origin = 'latest change'
),
members AS (SELECT DISTINCT business_id, unnest(category_names) AS category_name FROM current_businesses)
SELECT *
FROM (SELECT category_name, count(*) AS business_count, avg(rating) AS avg_rating,
             sum(volume)::BIGINT AS review_volume,
             nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated_pct,
             high_rated_pct * least(1, review_volume / 1000) AS weighted_score
      FROM members JOIN (SELECT business_id, avg(stars) AS rating, sum(review_count) AS volume
                         FROM current_businesses GROUP BY ALL) USING (business_id)
      GROUP BY category_name)
LEFT JOIN (SELECT category_name, count(*) AS review_count, count(DISTINCT user_id) AS active_users,
                  count(DISTINCT user_id) AS users_reviewed,
                  nullif(count(DISTINCT user_id) FILTER (stars >= 4 AND user_id IN (FROM current_users)), 0)
                      AS engaged_users
           FROM current_reviews JOIN members USING (business_id) GROUP BY category_name) USING (category_name)
