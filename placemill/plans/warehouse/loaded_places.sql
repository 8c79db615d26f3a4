-- What the warehouse gives back for each staging row, apart from its arbitrary fact id.
SELECT
    row_id,
    trim(id, ' ') AS external_id,
    trim(coalesce(parent_id, ''), ' ') AS parent_id,
    nullif(lower(trim(brand, ' ')), '') AS brand,
    if(trim(brand, ' ') <> '', lower(trim(coalesce(brand_id, ''), ' ')), NULL) AS brand_id,
    nullif(lower(trim(top_category, ' ')), '') AS top_category,
    if(trim(top_category, ' ') <> '', nullif(lower(trim(sub_category, ' ')), ''), NULL)
        AS sub_category,
    coalesce(postal_code, 0) AS postal_code,
    lower(trim(coalesce(location_name, ''), ' ')) AS location_name,
    latitude,
    longitude,
    lower(trim(coalesce(country_code, ''), ' ')) AS country_code,
    lower(trim(coalesce(city, ''), ' ')) AS city,
    lower(trim(coalesce(region, ''), ' ')) AS region,
    lower(trim(coalesce(operation_hours, ''), ' ')) AS operation_hours,
    lower(trim(coalesce(geometry_type, ''), ' ')) AS geometry_type,
    lower(trim(coalesce(polygon_wkt, ''), ' ')) AS polygon_wkt
FROM poi_stage
