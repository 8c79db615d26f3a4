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
), ends AS (
    SELECT
        place_key,
        first(state) FILTER (change_id IS NULL) AS staged,
        last(state ORDER BY changed_at NULLS FIRST, change_id) AS final,
        count(change_id) AS change_count
    FROM states
    GROUP BY place_key
)
SELECT
    place_key,
    CASE WHEN staged IS NULL THEN 'added' WHEN final IS NULL THEN 'removed' ELSE 'modified'
    END AS outcome,
    if(outcome = 'modified', array_to_string([
        name FOR name IN json_keys(final) IF (staged ->> name) IS DISTINCT FROM (final ->> name)
    ], ','), NULL) AS changed_columns,
    change_count
FROM ends
WHERE staged IS DISTINCT FROM final
