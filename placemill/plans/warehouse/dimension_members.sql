WITH places AS (
    SELECT
        coalesce(postal_code, 0)::VARCHAR AS postal_code,
        trim(coalesce(COLUMNS(* EXCLUDE (row_id, postal_code, latitude, longitude)), ''), ' ')
    FROM poi_stage
), labels (dimension, label, detail) AS (
    SELECT 'brand', brand, brand_id FROM places WHERE brand <> ''
    UNION ALL SELECT 'category', top_category, '' FROM places WHERE top_category <> ''
    UNION ALL SELECT 'sub_category', sub_category, top_category FROM places
        WHERE top_category <> '' AND sub_category <> ''
    UNION ALL SELECT 'postal_code', postal_code, city FROM places
    UNION ALL SELECT 'city', city, '' FROM places
    UNION ALL SELECT 'region', region, '' FROM places
    UNION ALL SELECT 'country', country_code, '' FROM places
    UNION ALL SELECT 'location_name', location_name, '' FROM places
    UNION ALL SELECT 'geometry_type', geometry_type, '' FROM places
)
SELECT
    dimension,
    lower(label) AS member,
    lower(detail) AS qualifier,
    min(label) AS spelling,
    count(*) AS poi_count
FROM labels
GROUP BY ALL
