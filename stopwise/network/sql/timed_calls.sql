-- The planned calls with their clock texts in seconds.
SELECT pub_date, trip_id, stop_id, stop_sequence, seconds[1] AS arrival_sec, seconds[2] AS departure_sec
FROM (
    SELECT *, list_transform([arrival_time, departure_time], lambda clock:
        CASE WHEN regexp_full_match(clock, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]') THEN
            3600 * try_cast(split_part(clock, ':', 1) AS INT)
            + 60 * try_cast(split_part(clock, ':', 2) AS INT)
            + try_cast(split_part(clock, ':', 3) AS INT)
        END) AS seconds
    FROM stop_times
)
