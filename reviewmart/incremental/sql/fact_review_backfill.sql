SELECT review_yearmonth, review_year < 2020 AS backfilled, count(*) AS review_count,
       count(DISTINCT review_id) AS distinct_reviews, sum(useful)::BIGINT AS useful_votes
FROM valid_reviews WHERE origin = 'landed' AND review_year >= 2018 GROUP BY ALL
