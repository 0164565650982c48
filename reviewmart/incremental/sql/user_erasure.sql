WITH erased AS (
    SELECT coalesce(list(DISTINCT document_id), []) AS ids
    FROM delete_feed WHERE source = 'user' AND document_id IS NOT NULL),
stored AS (
    SELECT 'raw_users' AS table_name, user_id, friends, NULL::BIGINT AS useful FROM raw_users
    UNION ALL SELECT 'fact_user_metrics', user_id, friends, NULL FROM kept_users
    UNION ALL SELECT 'raw_reviews', user_id, NULL, useful FROM raw_reviews
    UNION ALL SELECT 'fact_review', user_id, NULL, useful FROM kept_reviews),
judged AS (
    SELECT table_name, NOT coalesce(list_contains(ids, user_id), false) AS stays,
           CASE WHEN friends IS NULL THEN useful
                ELSE greatest(1, len([piece FOR piece IN string_split(friends, ',')
                                      IF NOT list_contains(ids, trim(piece, ' '))])) END AS amount
    FROM stored, erased)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(amount) FILTER (stays), 0)::BIGINT AS control_total
FROM (VALUES ('raw_users'), ('raw_reviews'), ('fact_user_metrics'), ('fact_review')) names(table_name)
LEFT JOIN judged USING (table_name) GROUP BY ALL
