SELECT * FROM exported_reviews WHERE date > '2020-01-01'
