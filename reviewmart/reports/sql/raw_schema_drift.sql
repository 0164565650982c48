WITH documents AS (
    SELECT source, doc, count(*) OVER (PARTITION BY source) AS total FROM export_lines WHERE doc IS NOT NULL
)
SELECT source, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS documents, count(*) / any_value(total) AS share
FROM documents, json_each(doc) GROUP BY ALL
