WITH places AS (SELECT * FROM kept_businesses WHERE region_name IN ('Highlands', 'Seaboard')),
regions AS (SELECT DISTINCT business_id, region_name FROM places),
reviews AS (
    SELECT *, min(reviewed_at) OVER (PARTITION BY user_id) AS first_at
    FROM kept_reviews SEMI JOIN places USING (business_id) WHERE review_year IN (2021, 2022) AND stars IN (4, 5)),
memberships AS (
    SELECT 'city' AS level, region_name, state, city, business_id FROM places
    UNION SELECT 'state', region_name, state, NULL, business_id FROM places
    UNION SELECT 'region', region_name, NULL, NULL, business_id FROM places
    UNION SELECT 'total', NULL, NULL, NULL, business_id FROM places),
wide AS (
    SELECT 'elite_impact' AS page, is_elite, count(*) AS review_count, count(DISTINCT user_id) AS active_users,
           avg(stars) AS avg_stars, sum(useful) AS useful_votes,
           ['review_count', 'active_users', 'avg_stars', 'useful_votes'] AS measures,
           [review_count, active_users, avg_stars, useful_votes] AS cells
    FROM reviews LEFT JOIN (SELECT user_id, bool_or(is_elite) AS is_elite FROM kept_users GROUP BY user_id) USING (user_id)
    GROUP BY is_elite
    UNION ALL BY NAME
    SELECT 'review_trend' AS page, review_year, review_yearmonth,
           ['review_count', 'active_users', 'new_users', 'avg_stars'] AS measures,
           [count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (reviewed_at = first_at), avg(stars)] AS cells
    FROM reviews GROUP BY review_year, review_yearmonth
    UNION ALL BY NAME
    SELECT 'regional_review_patterns' AS page, region_name, review_year,
           ['review_count', 'active_users', 'reviewed_businesses', 'avg_stars', 'high_share'] AS measures,
           [count(*), count(DISTINCT user_id), count(DISTINCT business_id), avg(stars),
            count(*) FILTER (stars >= 4) / count(*)] AS cells
    FROM reviews JOIN regions USING (business_id) GROUP BY region_name, review_year
    UNION ALL BY NAME
    SELECT 'region_drilldown' AS page, level, region_name, state, city,
           nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated,
           ['business_count', 'avg_rating', 'review_volume', 'high_rated_pct', 'weighted_score'] AS measures,
           [count(*), avg(rating), sum(volume), high_rated, high_rated * least(1, sum(volume) / 1000)] AS cells
    FROM memberships JOIN business_facts USING (business_id) GROUP BY level, region_name, state, city
    UNION ALL BY NAME
    (SELECT 'category_treemap' AS page, region_name, category_name,
            row_number() OVER (PARTITION BY region_name ORDER BY sum(volume) DESC, category_name) AS tile,
            ['position', 'review_volume', 'share'] AS measures,
            [tile, sum(volume), sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY region_name), 0)] AS cells
     FROM regions JOIN business_categories USING (business_id) JOIN business_facts USING (business_id)
     GROUP BY region_name, category_name QUALIFY tile <= 10))
SELECT page, level, region_name, state, city, category_name, is_elite, review_year, review_yearmonth,
       unnest(measures) AS measure, unnest(cells)::DOUBLE AS value
FROM wide
