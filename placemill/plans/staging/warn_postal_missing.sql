SELECT
    row_id,
    2 AS log_type,
    'Postal Code is missing for City: ' || city AS log_event_desc,
    id AS data_id
FROM poi_stage
WHERE city IS NOT NULL AND postal_code IS NULL
