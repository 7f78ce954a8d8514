-- The normal distribution is summed from its power series.
-- uses: rides_with_risk
WITH connections AS (
    SELECT a.route_id, a.dow, a.from_stop, a.to_stop, a.arrival_sec, a.travel_sec,
           min(b.arrival_sec - b.travel_sec) - a.arrival_sec - 120 AS slack_sec, a.risk_sec, a.std_sec
    FROM rides_with_risk a
    JOIN rides_with_risk b
      ON b.from_stop = a.to_stop AND b.dow = a.dow AND b.route_id <> a.route_id
     AND b.arrival_sec - b.travel_sec >= a.arrival_sec + 120
    GROUP BY 1, 2, 3, 4, 5, 6, 8, 9
)
SELECT * EXCLUDE (z),
       CASE WHEN std_sec = 0 OR slack_sec = 0 THEN (slack_sec >= risk_sec)::INT::DOUBLE
            ELSE 0.5 + z * exp(-z * z / 2) / sqrt(2 * pi()) * list_reduce(
                range(301, 1, -2)::DOUBLE[], lambda rest, odd: 1 + rest * z * z / odd, 1::DOUBLE)
       END AS confidence
FROM (
    SELECT *, least(greatest((slack_sec - risk_sec) / nullif(std_sec, 0), -9), 9) AS z FROM connections
)
