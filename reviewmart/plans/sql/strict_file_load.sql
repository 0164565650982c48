SELECT source, file_name,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND doc IS NULL) AS malformed_lines,
       min(line_id) FILTER (NOT is_blank AND doc IS NULL) AS first_bad_line_id,
       malformed_lines = 0 AS accepted,
       CASE WHEN malformed_lines = 0 THEN count(doc) ELSE 0 END AS loaded_rows
FROM export_lines GROUP BY source, file_name
