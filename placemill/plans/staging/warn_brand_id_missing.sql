SELECT
    row_id,
    2 AS log_type,
    'Brand ID is missing for Brand: ' || brand AS log_event_desc,
    id AS data_id
FROM poi_stage
WHERE brand IS NOT NULL AND brand_id IS NULL
