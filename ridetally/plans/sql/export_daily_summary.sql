WITH exported AS MATERIALIZED (SELECT * FROM ($export_lines) WHERE length(date) = 10), ranks AS ($export_ranks)
SELECT date, tripsCount, averageDuration, station, departures AS trips, stations
FROM (SELECT date, count(*) AS tripsCount, avg(duration) AS averageDuration FROM exported GROUP BY date)
JOIN (SELECT * FROM ranks WHERE departure_rank = 1) USING (date)
JOIN (SELECT date, list(station ORDER BY traffic_rank)[:3] AS stations FROM ranks GROUP BY date) USING (date)
