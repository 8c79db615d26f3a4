SELECT
    row_id,
    trim(id, ' ') AS external_id,
    trim(coalesce(parent_id, ''), ' ') AS parent_id,
    lower(trim(coalesce(country_code, ''), ' ')) AS country_code,
    lower(trim(coalesce(city, ''), ' ')) AS city,
    lower(trim(coalesce(region, ''), ' ')) AS region,
    latitude,
    longitude,
    nullif(lower(trim(top_category, ' ')), '') AS category,
    if(category IS NULL, NULL, nullif(lower(trim(sub_category, ' ')), '')) AS sub_category,
    lower(trim(coalesce(polygon_wkt, ''), ' ')) AS polygon_wkt,
    lower(trim(coalesce(location_name, ''), ' ')) AS location_name,
    coalesce(postal_code, 0) AS postal_code,
    lower(trim(coalesce(operation_hours, ''), ' ')) AS operation_hours
FROM poi_stage
WHERE lower(trim(region, ' ')) = 'zv' AND lower(trim(top_category, ' ')) = 'food markets'
