WITH events AS (
    SELECT lower(trim(id, ' ')) AS place_key, false AS is_delete, * EXCLUDE (row_id, id)
    FROM poi_stage
    WHERE place_key <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY place_key)
    UNION ALL BY NAME
    SELECT DISTINCT lower(trim(id, ' ')) AS place_key, * EXCLUDE (received_at, id)
    FROM poi_changes
    WHERE place_key <> ''
), cleaned AS (
    SELECT
        place_key,
        change_id,
        changed_at,
        is_delete,
        trim(coalesce(parent_id, ''), ' ') AS parent_id,
        trim(coalesce(brand, ''), ' ') AS brand,
        trim(coalesce(brand_id, ''), ' ') AS brand_id,
        trim(coalesce(top_category, ''), ' ') AS top_category,
        trim(coalesce(sub_category, ''), ' ') AS sub_category,
        trim(coalesce(category_tags, ''), ' ') AS category_tags,
        coalesce(postal_code, 0) AS postal_code,
        trim(coalesce(location_name, ''), ' ') AS location_name,
        latitude::VARCHAR AS latitude,
        longitude::VARCHAR AS longitude,
        trim(coalesce(country_code, ''), ' ') AS country_code,
        trim(coalesce(city, ''), ' ') AS city,
        trim(coalesce(region, ''), ' ') AS region,
        trim(coalesce(operation_hours, ''), ' ') AS operation_hours,
        trim(coalesce(geometry_type, ''), ' ') AS geometry_type,
        trim(coalesce(polygon_wkt, ''), ' ') AS polygon_wkt
    FROM events
), states AS (
    SELECT
        place_key,
        change_id,
        changed_at,
        if(is_delete, NULL, to_json(struct_pack(
            *COLUMNS(* EXCLUDE (place_key, change_id, changed_at, is_delete))))) AS state
    FROM cleaned
), effective AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY place_key, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM effective
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY place_key ORDER BY changed_at NULLS FIRST)
)
SELECT
    place_key,
    (count(state) OVER in_time)::INTEGER AS version_no,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to,
    state ->> 'location_name' AS location_name
FROM turns
WINDOW in_time AS (PARTITION BY place_key ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
