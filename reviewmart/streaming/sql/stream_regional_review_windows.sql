SELECT region_name, review_date - age::INTEGER AS window_start, count(*) AS review_count, avg(stars) AS avg_stars
FROM (SELECT *, unnest(range(7)) AS age FROM kept_reviews) JOIN business_regions USING (business_id) GROUP BY ALL
