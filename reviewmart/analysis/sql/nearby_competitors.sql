WITH located AS (
    SELECT business_id, radians(latitude) AS north, radians(longitude) AS east,
           [c FOR c IN category_names IF c <> ''] AS names
    FROM kept_businesses WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
rivals AS (
    SELECT a.business_id, b.business_id AS rival
    FROM located a JOIN located b ON b.north BETWEEN a.north - 0.0001 AND a.north + 0.0001
    WHERE a.business_id <> b.business_id AND list_has_any(a.names, b.names)
      AND sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
          <= sin(500 / 6371000 / 2) ^ 2
)
SELECT business_id, count(DISTINCT rival) AS competitors
FROM located LEFT JOIN rivals USING (business_id) GROUP BY business_id
