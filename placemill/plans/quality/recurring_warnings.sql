WITH warned AS (
    SELECT
        lower(trim(data_id, ' ')) AS place_key,
        lower(trim(split_part(coalesce(log_event_desc, ''), ':', 1), ' ')) AS kind,
        logged_at::DATE AS log_day
    FROM audit_log
    WHERE log_type = 2 AND logged_at IS NOT NULL AND trim(data_id, ' ') <> ''
), runs AS (
    SELECT
        *,
        log_day - dense_rank() OVER (PARTITION BY place_key, kind ORDER BY log_day)::INTEGER AS run
    FROM warned
)
SELECT
    place_key,
    kind,
    min(log_day) AS first_day,
    max(log_day) AS last_day,
    count(DISTINCT log_day)::INTEGER AS day_count,
    count(*) AS entries,
    place_key IN (SELECT lower(trim(coalesce(id, ''), ' ')) FROM poi_stage) AS still_staged
FROM runs
GROUP BY place_key, kind, run
HAVING day_count >= 3
