SELECT * FROM raw_reviews WHERE date > '2020-01-01'
