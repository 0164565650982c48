WITH years AS (
    SELECT DISTINCT user_id, try_cast(piece AS BIGINT) AS elite_year
    FROM (SELECT user_id, trim(unnest(string_split(elite, ',')), ' ') AS piece FROM kept_users)
    WHERE regexp_full_match(piece, '[0-9]{4}')
)
SELECT elite_year, count(*) AS elite_users,
       count(*) FILTER (elite_year = list_min(all_years)) AS first_time_users,
       count(*) FILTER (list_contains(all_years, elite_year - 1)) AS retained_users
FROM (SELECT *, list(elite_year) OVER (PARTITION BY user_id) AS all_years FROM years) GROUP BY elite_year
