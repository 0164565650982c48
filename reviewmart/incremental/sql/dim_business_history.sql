SELECT business_id, version, name, city, state, is_open, valid_from, valid_to, is_current
FROM business_versions
