WITH reviews AS (
    SELECT business_id, review_date, review_id, max(stars) AS stars
    FROM valid_reviews SEMI JOIN kept_businesses USING (business_id) WHERE origin = 'landed' GROUP BY ALL)
SELECT d.*, count(r.review_id) AS reviews_before, avg(r.stars) AS avg_stars_before
FROM (SELECT business_id, review_date, count(*) AS review_count, avg(stars) AS avg_stars
      FROM reviews WHERE review_date >= '2020-01-01' GROUP BY ALL HAVING count(*) >= 3) d
LEFT JOIN reviews r
       ON r.business_id = d.business_id AND d.review_date - r.review_date BETWEEN 1 AND 28
GROUP BY d.business_id, d.review_date, d.review_count, d.avg_stars
HAVING d.review_count * 28 >= 3 * reviews_before
