SELECT word, count(*) AS review_count, avg(stars) AS avg_stars,
       count(*) FILTER (stars <= 2) AS low_reviews, count(*) FILTER (stars >= 4) AS high_reviews
FROM (SELECT stars, unnest(list_distinct([lower(w) FOR w IN regexp_extract_all(text, '\pL+')])) AS word
      FROM kept_reviews WHERE stars IS NOT NULL)
GROUP BY word HAVING count(*) >= 5
