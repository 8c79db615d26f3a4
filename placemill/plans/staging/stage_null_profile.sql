WITH counted AS (
    SELECT [count(*) - count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false))]
        AS '\0'
    FROM (SELECT * EXCLUDE (row_id, id) FROM poi_stage)
)
SELECT column_name, counts[1] AS null_count, counts[2] AS blank_count, counts[1] > 0 AS has_null
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE counts)
