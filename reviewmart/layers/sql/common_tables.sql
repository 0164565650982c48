WITH
export_lines AS (
    SELECT *,
           trim(line, ' ') = '' AS is_blank,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM (SELECT 'business' AS source, * FROM business_lines
          UNION ALL SELECT 'review', * FROM review_lines
          UNION ALL SELECT 'user', * FROM user_lines)
),
-- A value's JSON text casts to a number only if it is one: a string would keep its quotes.
exported_businesses AS (
    SELECT doc ->> 'business_id' AS business_id, doc ->> 'name' AS name, doc ->> 'address' AS address,
           doc ->> 'city' AS city, doc ->> 'state' AS state, doc ->> 'postal_code' AS postal_code,
           try_cast((doc -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((doc -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((doc -> 'stars')::VARCHAR AS DOUBLE) AS stars,
           try_cast((doc -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
           try_cast((doc -> 'is_open')::VARCHAR AS BIGINT) AS is_open,
           doc ->> 'attributes' AS attributes, doc ->> 'categories' AS categories, doc ->> 'hours' AS hours
    FROM export_lines WHERE source = 'business' AND doc IS NOT NULL
),
exported_reviews AS (
    SELECT doc ->> 'review_id' AS review_id, doc ->> 'user_id' AS user_id, doc ->> 'business_id' AS business_id,
           try_cast((doc -> 'stars')::VARCHAR AS DOUBLE) AS stars,
           CASE WHEN json_type(doc -> 'date') = 'VARCHAR' THEN doc ->> 'date' END AS date,
           doc ->> 'text' AS text,
           try_cast((doc -> 'useful')::VARCHAR AS BIGINT) AS useful,
           try_cast((doc -> 'funny')::VARCHAR AS BIGINT) AS funny,
           try_cast((doc -> 'cool')::VARCHAR AS BIGINT) AS cool
    FROM export_lines WHERE source = 'review' AND doc IS NOT NULL
),
exported_users AS (
    SELECT doc ->> 'user_id' AS user_id, doc ->> 'name' AS name,
           try_cast((doc -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
           CASE WHEN json_type(doc -> 'member_since') = 'VARCHAR' THEN doc ->> 'member_since' END AS member_since,
           doc ->> 'friends' AS friends,
           try_cast((doc -> 'useful')::VARCHAR AS BIGINT) AS useful,
           try_cast((doc -> 'funny')::VARCHAR AS BIGINT) AS funny,
           try_cast((doc -> 'cool')::VARCHAR AS BIGINT) AS cool,
           try_cast((doc -> 'fans')::VARCHAR AS BIGINT) AS fans,
           doc ->> 'elite' AS elite,
           try_cast((doc -> 'average_stars')::VARCHAR AS DOUBLE) AS average_stars,
           try_cast((doc -> 'compliment_hot')::VARCHAR AS BIGINT) AS compliment_hot,
           try_cast((doc -> 'compliment_more')::VARCHAR AS BIGINT) AS compliment_more,
           try_cast((doc -> 'compliment_profile')::VARCHAR AS BIGINT) AS compliment_profile,
           try_cast((doc -> 'compliment_cute')::VARCHAR AS BIGINT) AS compliment_cute,
           try_cast((doc -> 'compliment_list')::VARCHAR AS BIGINT) AS compliment_list,
           try_cast((doc -> 'compliment_note')::VARCHAR AS BIGINT) AS compliment_note,
           try_cast((doc -> 'compliment_plain')::VARCHAR AS BIGINT) AS compliment_plain,
           try_cast((doc -> 'compliment_cool')::VARCHAR AS BIGINT) AS compliment_cool,
           try_cast((doc -> 'compliment_funny')::VARCHAR AS BIGINT) AS compliment_funny,
           try_cast((doc -> 'compliment_writer')::VARCHAR AS BIGINT) AS compliment_writer,
           try_cast((doc -> 'compliment_photos')::VARCHAR AS BIGINT) AS compliment_photos
    FROM export_lines WHERE source = 'user' AND doc IS NOT NULL
),
kept_states AS (
    SELECT trim(upper(abbreviation), ' ') AS state, trim(name, ' ') AS state_name, trim(region, ' ') AS region_name
    FROM raw_states WHERE name IS NOT NULL AND abbreviation IS NOT NULL AND region IS NOT NULL
),
counted_businesses AS (
    SELECT * REPLACE (trim(upper(state), ' ') AS state),
           [regexp_replace(lower(piece), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            FOR piece IN string_split(categories, ',')] AS category_names
    FROM (SELECT 'landed' AS origin, * FROM raw_businesses
          UNION ALL BY NAME SELECT 'feed' AS origin, * FROM business_feed
          UNION ALL BY NAME SELECT 'export' AS origin, * FROM exported_businesses)
    WHERE is_open = 1 AND review_count IS NOT NULL
),
numbered_categories AS (
    SELECT row_number() OVER (ORDER BY category_name) AS category_id, category_name
    FROM (SELECT DISTINCT unnest(category_names) AS category_name FROM counted_businesses WHERE origin = 'landed')
),
kept_businesses AS (
    SELECT *, (SELECT min(region_name) FROM kept_states s WHERE s.state = b.state) AS region_name
    FROM counted_businesses b WHERE origin = 'landed' AND business_id IS NOT NULL
),
business_rows AS (SELECT DISTINCT business_id, name, city, state FROM kept_businesses),
business_regions AS (SELECT DISTINCT business_id, region_name FROM kept_businesses),
business_categories AS (SELECT DISTINCT business_id, unnest(category_names) AS category_name FROM kept_businesses),
business_facts AS (
    SELECT business_id, avg(stars) AS rating, sum(review_count)::BIGINT AS volume
    FROM kept_businesses GROUP BY business_id
),
counted_users AS (
    SELECT *,
           CASE WHEN regexp_full_match(member_since, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(member_since, '%Y-%m-%d')::DATE END AS joined_on,
           list_sum([0, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
                     compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
                     compliment_photos])::BIGINT AS compliment_total,
           len(string_split(friends, ',')) AS friends_count,
           coalesce(elite <> '', false) AS is_elite
    FROM (SELECT 'landed' AS origin, * FROM raw_users
          UNION ALL BY NAME
          (SELECT 'latest change' AS origin, * FROM user_feed
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1))
    WHERE user_id IS NOT NULL AND review_count IS NOT NULL AND member_since > '2020-01-01'
),
kept_users AS (SELECT * FROM counted_users WHERE origin = 'landed'),
user_rows AS (SELECT DISTINCT user_id, name, joined_on AS member_since, elite, friends FROM kept_users),
valid_reviews AS (
    SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS reviewed_at, reviewed_at::DATE AS review_date,
           year(reviewed_at) AS review_year, strftime(reviewed_at, '%Y-%m') AS review_yearmonth
    FROM (SELECT 'landed' AS origin, * FROM raw_reviews
          UNION ALL BY NAME SELECT 'export' AS origin, * FROM exported_reviews
          UNION ALL BY NAME
          (SELECT 'latest change' AS origin, * FROM review_feed
           QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1))
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
      AND strftime(reviewed_at, '%Y-%m-%d %H:%M:%S') = date
),
kept_reviews AS (SELECT * FROM valid_reviews WHERE origin = 'landed' AND review_year >= 2020),
current_reviews AS (
    SELECT * FROM kept_reviews ANTI JOIN review_feed USING (review_id)
    UNION ALL SELECT * FROM valid_reviews WHERE origin = 'latest change' AND review_year >= 2020
),
business_entries AS (
    SELECT business_id, changed_at, (name, city, state, is_open) AS tracked, name, city, state, is_open
    FROM (SELECT * REPLACE (trim(upper(state), ' ') AS state)
          FROM (SELECT * FROM raw_businesses UNION ALL BY NAME SELECT * FROM business_feed))
    WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_id, changed_at
        ORDER BY change_id DESC, name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, is_open NULLS FIRST) = 1
),
version_starts AS (
    SELECT * FROM business_entries
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY business_id ORDER BY changed_at NULLS FIRST)
),
business_versions AS (
    SELECT business_id, row_number() OVER timeline AS version, name, city, state, is_open, changed_at AS valid_from,
           lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
    FROM version_starts WINDOW timeline AS (PARTITION BY business_id ORDER BY changed_at NULLS FIRST)
)
