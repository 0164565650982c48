SELECT source, file_name, reason, count(*) AS lines, min(line_id) AS first_line_id
FROM (SELECT source, file_name, line_id,
             if(starts_with(ltrim(line, ' '), '{'), 'broken_object', 'not_an_object') AS reason
      FROM export_lines WHERE doc IS NULL AND NOT is_blank
      UNION ALL
      SELECT source, file_name, line_id, 'invalid_date'
      FROM (SELECT *, doc ->> 'date' AS date FROM export_lines
            WHERE source = 'review' AND json_type(doc -> 'date') = 'VARCHAR')
      WHERE date > '2020-01-01' AND (doc ->> 'review_id') IS NOT NULL
        AND (doc ->> 'user_id') IS NOT NULL AND (doc ->> 'business_id') IS NOT NULL
        AND strftime(try_strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM date)
GROUP BY ALL
