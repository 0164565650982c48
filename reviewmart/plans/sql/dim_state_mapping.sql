SELECT row_number() OVER (ORDER BY state, state_name, region_name) AS state_id, * FROM kept_states
