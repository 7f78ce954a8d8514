-- uses: region_stops
WITH timed AS (
    SELECT *, list_transform([depart_at, arrive_by], lambda clock:
        CASE WHEN regexp_full_match(clock, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]') THEN
            3600 * try_cast(split_part(clock, ':', 1) AS INT)
            + 60 * try_cast(split_part(clock, ':', 2) AS INT)
            + try_cast(split_part(clock, ':', 3) AS INT)
        END) AS seconds
    FROM journey_requests
)
SELECT request_id,
       CASE WHEN (dow BETWEEN 1 AND 7) IS NOT TRUE THEN 'bad_day'
            WHEN (seconds[1] <= seconds[2]) IS NOT TRUE THEN 'bad_time'
            WHEN min_confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
            WHEN (origin_stop_id IN (SELECT stop_id FROM region_stops)
                  AND target_stop_id IN (SELECT stop_id FROM region_stops)) IS NOT TRUE
                THEN 'unknown_stop'
            WHEN origin_stop_id = target_stop_id THEN 'same_stop'
            ELSE 'ok' END AS status,
       seconds[1] AS depart_sec, seconds[2] AS arrive_sec
FROM timed
