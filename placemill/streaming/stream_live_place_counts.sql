WITH events AS (
    SELECT lower(trim(id, ' ')) AS place_key, false AS is_delete, * EXCLUDE (row_id, id)
    FROM poi_stage
    WHERE place_key <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY place_key)
    UNION ALL BY NAME
    SELECT DISTINCT lower(trim(id, ' ')) AS place_key, * EXCLUDE (received_at, id)
    FROM poi_changes
    WHERE place_key <> ''
), places AS (
    SELECT * FROM events
    QUALIFY NOT is_delete AND row_number() OVER (
        PARTITION BY place_key ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT
    lower(trim(coalesce(country_code, ''), ' ')) AS country_code,
    lower(trim(coalesce(region, ''), ' ')) AS region,
    lower(trim(coalesce(top_category, ''), ' ')) AS top_category,
    count(*) AS places,
    count(change_id) AS changed_places
FROM places
GROUP BY ALL
