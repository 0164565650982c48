WITH recent AS (
    SELECT *, stars IN (4, 5) AS picked, user_id IN (SELECT user_id FROM kept_users) AS has_profile
    FROM kept_reviews JOIN business_regions USING (business_id) WHERE review_year IN (2022, 2023)
),
of_businesses AS (
    SELECT region_name, review_year, count(*) AS business_count, avg(rating) AS avg_rating,
           sum(volume)::BIGINT AS review_volume,
           nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated_pct,
           high_rated_pct * least(1, review_volume / 1000) AS weighted_score
    FROM (SELECT DISTINCT region_name, review_year, business_id FROM recent WHERE picked)
    JOIN business_facts USING (business_id)
    GROUP BY region_name, review_year
),
of_reviews AS (
    SELECT region_name, review_year, nullif(count(*) FILTER (picked), 0) AS review_count,
           nullif(count(DISTINCT user_id) FILTER (picked), 0) AS active_users, active_users AS users_reviewed,
           nullif(count(DISTINCT user_id) FILTER (stars >= 4 AND has_profile), 0) AS engaged_users
    FROM recent GROUP BY region_name, review_year
)
SELECT r.region_name, r.review_year, b.* EXCLUDE (region_name, review_year), r.* EXCLUDE (region_name, review_year)
FROM of_reviews r
LEFT JOIN of_businesses b ON b.region_name IS NOT DISTINCT FROM r.region_name AND b.review_year = r.review_year
