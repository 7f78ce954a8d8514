-- For every link of the timetable, the chance that state j follows state i.
-- uses: trip_stations
WITH calls AS (
    SELECT operating_day, trip_id, bpuic, coalesce(arr_time, dep_time) AS planned,
           date_diff('second', planned, max(if(arr_time IS NULL, dep_actual, arr_actual))) AS delay
    FROM stop_events
    WHERE bpuic IS NOT NULL
    GROUP BY 1, 2, 3, 4
), states AS (
    SELECT *, (delay > 60)::INT + (delay > 120)::INT + (delay > 300)::INT AS i
    FROM calls
    WHERE delay IS NOT NULL
), steps AS (
    SELECT bpuic::VARCHAR AS a, (lead(bpuic) OVER run)::VARCHAR AS b, i, lead(i) OVER run AS reached
    FROM states
    WINDOW run AS (PARTITION BY operating_day, trip_id ORDER BY planned, bpuic)
), overall AS (
    SELECT i, j, coalesce(avg((reached = j)::INT), (i = j)::INT) AS share
    FROM range(4) AS earlier(i) CROSS JOIN range(4) AS later(j) LEFT JOIN steps USING (i)
    GROUP BY i, j
)
SELECT a, b, i, j, (count(*) FILTER (reached = j) + share) / (count(reached) + 1) AS chance
FROM (SELECT DISTINCT station AS a, next_station AS b FROM trip_stations)
CROSS JOIN overall
LEFT JOIN steps USING (a, b, i)
GROUP BY a, b, i, j, share
