WITH events AS (
    SELECT lower(trim(id, ' ')) AS place_key, false AS is_delete, * EXCLUDE (row_id, id)
    FROM poi_stage
    WHERE place_key <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY place_key)
    UNION ALL BY NAME
    SELECT DISTINCT lower(trim(id, ' ')) AS place_key, * EXCLUDE (received_at, id)
    FROM poi_changes
    WHERE place_key <> ''
)
SELECT
    place_key,
    change_id,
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
    trim(coalesce(polygon_wkt, ''), ' ') AS polygon_wkt
FROM events
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY place_key ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
