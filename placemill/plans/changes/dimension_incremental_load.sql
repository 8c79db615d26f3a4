WITH records AS (
    SELECT
        received_at,
        change_id,
        lower(trim(coalesce(COLUMNS('^(country_code|region|city|location_name)$'), ''), ' '))
    FROM (SELECT * FROM poi_stage UNION ALL BY NAME SELECT * FROM poi_changes WHERE NOT is_delete)
), first_mentions AS (
    SELECT *
    FROM (UNPIVOT records ON country_code, region, city, location_name
          INTO NAME dimension VALUE member)
    QUALIFY row_number() OVER (
        PARTITION BY dimension, member ORDER BY received_at NULLS FIRST, change_id) = 1
)
SELECT
    dimension,
    member,
    row_number() OVER (PARTITION BY dimension ORDER BY received_at NULLS FIRST, change_id, member)
        AS member_id,
    change_id AS first_change_id
FROM first_mentions
