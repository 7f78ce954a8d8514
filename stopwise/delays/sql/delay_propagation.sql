-- uses: trip_stations, link_delay_chances
WITH RECURSIVE carried AS (
    SELECT way, place AS start, place, state::INT AS from_state, state, 1::DOUBLE AS p
    FROM trip_stations, range(4) AS states(state)
    UNION ALL
    SELECT way, start, place + 1, from_state, j, sum(p * chance)
    FROM carried JOIN link_delay_chances ON a = way[place] AND b = way[place + 1] AND i = state
    GROUP BY ALL
)
SELECT array_to_string(way[start:place], ':') AS stretch, from_state,
       max(p) FILTER (state = 0) AS p0, max(p) FILTER (state = 1) AS p1,
       max(p) FILTER (state = 2) AS p2, max(p) FILTER (state = 3) AS p3
FROM carried
WHERE place > start
GROUP BY ALL
