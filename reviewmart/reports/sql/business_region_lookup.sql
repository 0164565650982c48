SELECT business_rows.*, state_name, region_name
FROM business_rows
LEFT JOIN (SELECT * FROM kept_states
           QUALIFY row_number() OVER (PARTITION BY state ORDER BY region_name, state_name) = 1) USING (state)
