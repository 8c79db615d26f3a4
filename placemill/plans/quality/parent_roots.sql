WITH RECURSIVE places AS (
    SELECT
        lower(trim(id, ' ')) AS place_key,
        lower(trim(coalesce(parent_id, ''), ' ')) AS parent
    FROM poi_stage
    WHERE trim(id, ' ') <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY place_key)
), reached AS (
    SELECT
        place_key,
        place_key AS root_key,
        0 AS depth,
        if(parent = '', 'rooted', 'orphaned') AS status
    FROM places
    WHERE parent NOT IN (SELECT place_key FROM places)
    UNION ALL
    SELECT places.place_key, root_key, depth + 1, status
    FROM reached
    JOIN places ON places.parent = reached.place_key
)
SELECT place_key, root_key, depth, coalesce(status, 'cyclic') AS status
FROM places
LEFT JOIN reached USING (place_key)
