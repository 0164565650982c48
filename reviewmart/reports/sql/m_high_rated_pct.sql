SELECT state, count(*) AS business_count, nullif(count(*) FILTER (rating >= 4), 0) / count(*) AS high_rated_pct
FROM (SELECT DISTINCT business_id, state FROM kept_businesses) JOIN business_facts USING (business_id)
GROUP BY state
