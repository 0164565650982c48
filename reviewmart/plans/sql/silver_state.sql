SELECT trim(upper(abbreviation), ' ') AS state, trim(name, ' ') AS state_name, trim(region, ' ') AS region
FROM raw_states WHERE abbreviation IS NOT NULL
