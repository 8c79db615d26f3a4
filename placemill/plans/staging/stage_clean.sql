SELECT
    row_id,
    trim(id, ' ') AS id,
    trim(coalesce(parent_id, ''), ' ') AS parent_id,
    trim(coalesce(brand, ''), ' ') AS brand,
    trim(coalesce(brand_id, ''), ' ') AS brand_id,
    trim(coalesce(top_category, ''), ' ') AS top_category,
    trim(coalesce(sub_category, ''), ' ') AS sub_category,
    trim(coalesce(category_tags, ''), ' ') AS category_tags,
    coalesce(postal_code, 0) AS postal_code,
    trim(coalesce(location_name, ''), ' ') AS location_name,
    latitude,
    longitude,
    trim(coalesce(country_code, ''), ' ') AS country_code,
    trim(coalesce(city, ''), ' ') AS city,
    trim(coalesce(region, ''), ' ') AS region,
    trim(coalesce(operation_hours, ''), ' ') AS operation_hours,
    trim(coalesce(geometry_type, ''), ' ') AS geometry_type,
    trim(coalesce(polygon_wkt, ''), ' ') AS polygon_wkt,
    NOT (country_code IS NULL OR region IS NULL OR city IS NULL OR latitude IS NULL
         OR longitude IS NULL OR top_category IS NULL OR location_name IS NULL
         OR postal_code IS NULL) AS completed_data
FROM poi_stage
