-- The location dimension, apart from its arbitrary ids.
SELECT
    min(row_id) AS first_row_id,
    lower(trim(coalesce(location_name, ''), ' ')) AS location_name,
    latitude,
    longitude,
    lower(trim(coalesce(polygon_wkt, ''), ' ')) AS polygon_wkt,
    lower(trim(coalesce(operation_hours, ''), ' ')) AS operation_hours,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS has_point,
    count(*) AS poi_count
FROM poi_stage
GROUP BY ALL
