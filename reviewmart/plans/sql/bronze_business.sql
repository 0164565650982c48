SELECT * EXCLUDE (is_open) FROM exported_businesses WHERE is_open = 1
