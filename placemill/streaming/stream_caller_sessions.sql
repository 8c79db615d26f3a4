WITH calls AS (
    SELECT DISTINCT request_id, caller_id, requested_at
    FROM search_requests
    WHERE caller_id IS NOT NULL
), gaps AS (
    SELECT
        *,
        requested_at - lag(requested_at) OVER (PARTITION BY caller_id ORDER BY requested_at) AS gap
    FROM calls
), sessions AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTES)
            OVER (PARTITION BY caller_id ORDER BY requested_at) AS session
    FROM gaps
)
SELECT
    caller_id,
    min(requested_at) AS session_start,
    max(requested_at) AS session_end,
    count(*) AS requests,
    first(request_id ORDER BY requested_at, request_id) AS first_request_id
FROM sessions
GROUP BY caller_id, session
