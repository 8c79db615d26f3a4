WITH places AS (
    SELECT
        row_id,
        coalesce(postal_code, 0) AS postal_code,
        latitude,
        longitude,
        lower(trim(coalesce(
            COLUMNS(* EXCLUDE (row_id, postal_code, latitude, longitude)), ''), ' '))
    FROM poi_stage
), sizes AS (
    SELECT
        count(DISTINCT (brand, brand_id)) FILTER (brand <> '') AS brand,
        count(DISTINCT top_category) FILTER (top_category <> '') AS category,
        count(DISTINCT (top_category, sub_category))
            FILTER (top_category <> '' AND sub_category <> '') AS sub_category,
        count(DISTINCT city) AS city,
        count(DISTINCT (city, postal_code)) AS postal_code,
        count(DISTINCT region) AS region,
        count(DISTINCT country_code) AS country,
        count(DISTINCT location_name) AS location_name,
        count(DISTINCT (location_name, latitude, longitude, polygon_wkt, operation_hours))
            AS location,
        count(DISTINCT geometry_type) AS geometry_type,
        count(*) AS poi
    FROM places
)
SELECT table_name, row_count, row_count AS distinct_ids
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count)
