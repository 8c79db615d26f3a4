WITH entries AS (
    SELECT
        logged_at::DATE AS log_day,
        CASE log_type WHEN 1 THEN 'ERROR' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'INFO' ELSE 'UNKNOWN'
        END AS severity,
        lower(trim(split_part(coalesce(log_event_desc, ''), ':', 1), ' ')) AS kind,
        nullif(lower(trim(data_id, ' ')), '') AS place
    FROM audit_log
    WHERE logged_at IS NOT NULL
), dated AS (
    SELECT *, min(log_day) OVER (PARTITION BY severity, kind, place) AS first_day FROM entries
)
SELECT
    log_day,
    severity,
    kind,
    count(*) AS entries,
    count(DISTINCT place) AS places,
    count(DISTINCT place) FILTER (log_day = first_day) AS new_places,
    sum(count(*)) OVER (
        PARTITION BY severity, kind ORDER BY log_day RANGE INTERVAL 6 DAYS PRECEDING
    )::BIGINT AS entries_7d
FROM dated
GROUP BY log_day, severity, kind
