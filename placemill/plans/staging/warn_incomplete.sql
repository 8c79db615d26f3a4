SELECT
    row_id,
    2 AS log_type,
    'Some of result set parameters are missing' AS log_event_desc,
    id AS data_id
FROM poi_stage
WHERE country_code IS NULL OR region IS NULL OR city IS NULL OR latitude IS NULL
    OR longitude IS NULL OR top_category IS NULL OR location_name IS NULL
    OR postal_code IS NULL
