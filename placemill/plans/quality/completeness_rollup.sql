WITH places AS (
    SELECT
        lower(trim(coalesce(country_code, ''), ' ')) AS country_code,
        lower(trim(coalesce(region, ''), ' ')) AS region,
        lower(trim(coalesce(city, ''), ' ')) AS city,
        nullif(lower(trim(id, ' ')), '') AS id,
        NOT (country_code IS NULL OR region IS NULL OR city IS NULL OR latitude IS NULL
             OR longitude IS NULL OR top_category IS NULL OR location_name IS NULL
             OR postal_code IS NULL) AS complete,
        brand IS NOT NULL AND brand_id IS NULL AS no_brand_id,
        city IS NOT NULL AND postal_code IS NULL AS no_postal_code
    FROM poi_stage
)
SELECT
    CASE grouping(country_code, region, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total'
    END AS geo_level,
    country_code,
    region,
    city,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (complete) AS complete_rows,
    count(*) FILTER (no_brand_id) AS brand_id_missing,
    count(*) FILTER (no_postal_code) AS postal_missing,
    complete_rows / row_count AS complete_share
FROM places
GROUP BY ROLLUP (country_code, region, city)
HAVING count(*) > 0
