WITH weekdays AS (
    SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_name,
           unnest(range(7)) * 1440 AS midnight
),
clocks AS (
    SELECT business_id, state, midnight, try_cast(string_split_regex(value ->> '$', '[:-]') AS INTEGER[]) AS n
    FROM kept_businesses, json_each(CASE WHEN json_valid(hours) THEN hours END) JOIN weekdays ON key = day_name
    WHERE regexp_full_match(value ->> '$', '\d\d?:\d\d?-\d\d?:\d\d?')
),
spans AS (
    SELECT business_id, state, midnight + n[1] * 60 + n[2] AS opens,
           (n[3] * 60 + n[4] - n[1] * 60 - n[2] + 1439) % 1440 + 1 AS minutes
    FROM clocks WHERE greatest(n[1], n[3]) <= 23 AND greatest(n[2], n[4]) <= 59
)
SELECT state, day_name, hour_of_day, count(DISTINCT business_id) AS business_count
FROM spans
JOIN (SELECT *, unnest(range(24)) AS hour_of_day FROM weekdays)
  ON (midnight + hour_of_day * 60 - opens + 10080) % 10080 < minutes
GROUP BY ALL
