WITH places AS (
    SELECT
        row_id,
        coalesce(postal_code, 0) AS postal_code,
        latitude,
        longitude,
        lower(trim(coalesce(
            COLUMNS(* EXCLUDE (row_id, postal_code, latitude, longitude)), ''), ' '))
    FROM poi_stage
), matched AS (
    SELECT
        row_id,
        brand,
        count(DISTINCT nullif(brand, '')) OVER (PARTITION BY brand_id) AS brand_matches,
        count(DISTINCT city) OVER (PARTITION BY postal_code) AS postal_matches,
        count(DISTINCT (polygon_wkt, operation_hours))
            FILTER (latitude IS NOT NULL AND longitude IS NOT NULL)
            OVER (PARTITION BY location_name, latitude, longitude) AS location_matches
    FROM places
)
SELECT
    * EXCLUDE (brand),
    greatest(brand_matches, 1) * postal_matches * greatest(location_matches, 1) AS fact_rows,
    brand = '' AND brand_matches > 0 AS false_brand
FROM matched
