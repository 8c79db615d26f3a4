WITH texts AS (
    UNPIVOT (SELECT id AS place_id, * EXCLUDE (postal_code, latitude, longitude, polygon_wkt)
             FROM poi_stage)
    ON COLUMNS(* EXCLUDE (row_id, place_id)) INTO NAME column_name VALUE content
)
SELECT row_id, column_name, place_id AS id, 'too_long' AS problem
FROM texts
WHERE length(content) > CASE
    WHEN column_name IN ('country_code', 'region') THEN 5
    WHEN column_name IN ('id', 'parent_id', 'brand_id', 'geometry_type') THEN 64
    WHEN column_name = 'city' THEN 200
    ELSE 1000
END
UNION ALL
SELECT row_id, 'latitude', id, if(latitude IS NULL, 'missing', 'out_of_range')
FROM poi_stage
WHERE latitude IS NULL OR abs(latitude) > 90
UNION ALL
SELECT row_id, 'longitude', id, if(longitude IS NULL, 'missing', 'out_of_range')
FROM poi_stage
WHERE longitude IS NULL OR abs(longitude) > 180
