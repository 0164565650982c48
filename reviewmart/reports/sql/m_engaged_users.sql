SELECT selection, review_year, threshold,
       nullif(count(DISTINCT user_id) FILTER (stars >= threshold AND has_profile), 0) AS engaged_users
FROM (SELECT *, user_id IN (SELECT user_id FROM kept_users) AS has_profile,
             unnest(['none', 'single', 'several']) AS selection, unnest([4, 5, 4])::BIGINT AS threshold
      FROM kept_reviews)
GROUP BY ALL
