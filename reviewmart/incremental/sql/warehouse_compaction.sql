SELECT review_yearmonth, count(*) AS review_count, count(DISTINCT review_id) AS distinct_reviews,
       sum(useful)::BIGINT AS useful_votes, 1::BIGINT AS data_files
FROM current_reviews GROUP BY ALL
