SELECT business_id, state, name, string_split(regexp_replace(categories, ',[\s\v]*', ',', 'g'), ',') AS categories,
       city, stars, review_count
FROM counted_businesses WHERE origin = 'landed'
