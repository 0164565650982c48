SELECT row_number() OVER (ORDER BY is_new, category_name) AS category_id, *
FROM (SELECT category_name, bool_and(origin = 'feed') AS is_new
      FROM (SELECT origin, unnest(category_names) AS category_name FROM counted_businesses WHERE origin <> 'export')
      GROUP BY category_name)
