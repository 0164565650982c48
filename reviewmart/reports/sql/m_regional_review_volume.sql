SELECT region_name, state, sum(volume)::BIGINT AS review_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY region_name), 0) AS region_share
FROM (SELECT DISTINCT business_id, region_name, state FROM kept_businesses) JOIN business_facts USING (business_id)
GROUP BY region_name, state
