SELECT business_id, strftime(month, '%Y-%m') AS review_yearmonth,
       count(*) FILTER (review_date >= month) AS review_count,
       avg(stars) FILTER (review_date >= month) AS avg_stars,
       avg(stars) FILTER (review_date >= month - INTERVAL 2 MONTH) AS avg_stars_3m,
       count(*) AS reviews_to_date
FROM (SELECT DISTINCT business_id, date_trunc('month', review_date) AS month
      FROM kept_reviews SEMI JOIN kept_businesses USING (business_id))
JOIN kept_reviews USING (business_id)
WHERE review_date <= last_day(month)
GROUP BY business_id, month
