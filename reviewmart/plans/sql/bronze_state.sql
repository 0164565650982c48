WITH records AS (
    SELECT [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM state_lines WHERE line NOT IN ('', 'Name,Abbreviation,Region')
)
SELECT cells[1] AS name, cells[2] AS abbreviation, cells[3] AS region FROM records
