SELECT 'business' AS source, count(*) AS raw_rows, count(*) FILTER (is_open = 1) AS bronze_rows,
       count(review_count) FILTER (is_open = 1) AS silver_rows, (SELECT count(*) FROM kept_businesses) AS gold_rows
FROM raw_businesses
UNION ALL
SELECT 'review', count(*), count(*) FILTER (date > '2020-01-01'), count(*) FILTER (date > '2020-01-01'),
       (SELECT count(*) FROM kept_reviews)
FROM raw_reviews
UNION ALL
SELECT 'user', count(*), count(*) FILTER (member_since > '2020-01-01'),
       count(review_count) FILTER (member_since > '2020-01-01'), (SELECT count(*) FROM kept_users)
FROM raw_users
UNION ALL
SELECT 'state', count(*), count(*), count(abbreviation), (SELECT count(*) FROM kept_states) FROM raw_states
