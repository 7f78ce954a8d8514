-- uses: event_delays
SELECT operating_day, trip_id, bpuic,
       if(dep_delay_sec IS NULL, arr_actual, dep_actual) AS seen_at,
       coalesce(dep_delay_sec, arr_delay_sec) AS delay_sec
FROM event_delays
WHERE bpuic IS NOT NULL AND delay_sec IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY operating_day, trip_id ORDER BY seen_at DESC, bpuic DESC, delay_sec DESC) = 1
