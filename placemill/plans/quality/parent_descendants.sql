WITH RECURSIVE places AS (
    SELECT
        lower(trim(id, ' ')) AS place_key,
        lower(trim(coalesce(parent_id, ''), ' ')) AS parent,
        nullif(lower(trim(brand, ' ')), '') AS brand,
        nullif(lower(trim(top_category, ' ')), '') AS category
    FROM poi_stage
    WHERE trim(id, ' ') <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY place_key)
), reached AS (
    SELECT *, []::VARCHAR[] AS ancestors
    FROM places
    WHERE parent NOT IN (SELECT place_key FROM places)
    UNION ALL
    SELECT places.*, list_prepend(places.parent, ancestors)
    FROM reached
    JOIN places ON places.parent = reached.place_key
), lineage AS (
    SELECT
        unnest(ancestors) AS place_key, generate_subscripts(ancestors, 1) AS links, brand, category
    FROM reached
)
SELECT
    place_key,
    count(*) FILTER (links = 1) AS children,
    count(*) AS descendants,
    max(links)::INTEGER AS height,
    count(DISTINCT brand) AS brands,
    count(DISTINCT category) AS categories
FROM lineage
GROUP BY place_key
