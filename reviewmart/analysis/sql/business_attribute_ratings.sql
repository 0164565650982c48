WITH members AS (
    SELECT business_id, key AS attribute, type, value
    FROM kept_businesses, json_each(CASE WHEN json_valid(attributes) AND attributes ~ '(?s)\s*\{.*' THEN attributes END)
),
leaves AS (
    SELECT * FROM members
    UNION ALL
    SELECT business_id, attribute || '.' || child.key, child.type, child.value
    FROM (SELECT business_id, attribute, value AS nested FROM members WHERE type = 'OBJECT'), json_each(nested) child
)
SELECT attribute, attribute_value, count(*) AS business_count, avg(rating) AS avg_rating
FROM (SELECT DISTINCT business_id, attribute, value ->> '$' AS attribute_value
      FROM leaves WHERE type IN ('VARCHAR', 'BOOLEAN'))
JOIN business_facts USING (business_id)
GROUP BY ALL
