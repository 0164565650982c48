WITH sources AS (
    SELECT *
    FROM (SELECT unnest(['2024-01-01', '2024-02-01', '2024-03-01', '2024-04-01'])::DATE AS create_date, *
          FROM (SELECT * FROM raw_businesses UNION ALL BY NAME SELECT DISTINCT * FROM business_feed))
    WHERE business_id IS NOT NULL AND (changed_at IS NULL OR changed_at < create_date)
    QUALIFY rank() OVER (
        PARTITION BY create_date, business_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT create_date, business_id, avg(stars) AS stars, sum(review_count)::BIGINT AS review_count
FROM sources WHERE is_open = 1 AND review_count IS NOT NULL GROUP BY ALL
