-- uses: delays_with_hourly_weather
WITH calls AS (
    SELECT trip_id, dow, bpuic, stop_name,
           strftime(arr_time, '%H:%M:%S') AS arrival, strftime(dep_time, '%H:%M:%S') AS departure
    FROM delays_with_hourly_weather
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, dow, arrival ORDER BY departure, bpuic, stop_name) = 1
)
SELECT trip_id, dow, row_number() OVER (PARTITION BY trip_id, dow ORDER BY arrival)::INT AS stop_sequence,
       bpuic, stop_name, arrival, departure
FROM calls
