WITH audited AS (
    SELECT
        change_id,
        unnest([
            CASE WHEN country_code IS NULL OR region IS NULL OR city IS NULL OR latitude IS NULL
                OR longitude IS NULL OR top_category IS NULL OR location_name IS NULL
                OR postal_code IS NULL
                THEN 'Some of result set parameters are missing' END,
            CASE WHEN brand_id IS NULL THEN 'Brand ID is missing for Brand: ' || brand END,
            CASE WHEN postal_code IS NULL THEN 'Postal Code is missing for City: ' || city END
        ]) AS log_event_desc,
        2 AS log_type,
        id AS data_id,
        received_at AS logged_at
    FROM poi_changes
    WHERE NOT is_delete
)
SELECT DISTINCT * FROM audited WHERE log_event_desc IS NOT NULL
