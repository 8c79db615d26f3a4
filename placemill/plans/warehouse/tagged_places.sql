-- The bridge from places to tags, apart from the arbitrary tag ids.
WITH pieces AS (
    SELECT row_id, lower(trim(unnest(tags), ' ')) AS tag, generate_subscripts(tags, 1) AS place
    FROM (SELECT row_id, string_split(category_tags, ',') AS tags FROM poi_stage)
)
SELECT
    row_id,
    tag,
    row_number() OVER (PARTITION BY row_id ORDER BY min(place)) AS tag_order,
    count(*) OVER (PARTITION BY tag) AS tag_rows
FROM pieces
WHERE tag <> ''
GROUP BY row_id, tag
