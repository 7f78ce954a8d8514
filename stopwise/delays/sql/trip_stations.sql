-- The stations of every distinct way that a timetable trip takes.
WITH ways AS (
    SELECT DISTINCT list(split_part(stop_id, ':', 1) ORDER BY stop_sequence) AS way
    FROM (SELECT DISTINCT pub_date, trip_id, stop_sequence, stop_id FROM stop_times WHERE stop_id IS NOT NULL)
    GROUP BY pub_date, trip_id
)
SELECT way, place, way[place] AS station, way[place + 1] AS next_station
FROM (SELECT way, unnest(range(1, len(way))) AS place FROM ways)
