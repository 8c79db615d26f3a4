WITH places AS (
    SELECT
        row_id,
        coalesce(postal_code, 0) AS postal_code,
        latitude,
        longitude,
        lower(trim(coalesce(
            COLUMNS(* EXCLUDE (row_id, postal_code, latitude, longitude)), ''), ' '))
    FROM poi_stage
), pairs (lookup_column, lookup_value, variant) AS (
    SELECT 'brand_id', brand_id, brand FROM places
    UNION ALL SELECT 'brand', brand, brand_id FROM places
    UNION ALL SELECT 'postal_code', postal_code::VARCHAR, city FROM places WHERE postal_code <> 0
    UNION ALL SELECT 'city', city, region FROM places
    UNION ALL SELECT 'sub_category', sub_category, top_category FROM places
), counted AS (
    SELECT *, count(*) AS uses FROM pairs WHERE lookup_value <> '' AND variant <> '' GROUP BY ALL
)
SELECT
    lookup_column,
    lookup_value,
    count(*) AS variant_count,
    sum(uses)::BIGINT AS row_count,
    first(variant ORDER BY uses DESC, variant) AS main_variant
FROM counted
GROUP BY ALL
HAVING count(*) > 1
