-- The four answers of each date, side by side.
SELECT date, averageDuration, tripsCount, station, trips, stations
FROM (SELECT date, avg(duration) AS averageDuration, count(*) AS tripsCount FROM ($logged_trips) GROUP BY date)
FULL JOIN ($popular_stations) USING (date)
FULL JOIN ($top_stations) USING (date)
