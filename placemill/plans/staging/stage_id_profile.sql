WITH variants AS (
    SELECT
        lower(trim(coalesce(id, ''), ' ')) AS place_key,
        * EXCLUDE (row_id, id),
        count(*) AS copies
    FROM poi_stage
    GROUP BY ALL
), ids AS (
    SELECT place_key, sum(copies) AS copies, count(*) AS variants FROM variants GROUP BY ALL
)
SELECT
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (place_key = ''), 0)::BIGINT AS missing_ids,
    count(*) FILTER (place_key <> '') AS distinct_ids,
    count(*) FILTER (place_key <> '' AND copies > 1) AS repeated_ids,
    count(*) FILTER (place_key <> '' AND variants > 1) AS conflicting_ids
FROM ids
