SELECT date_trunc('hour', started)::VARCHAR AS hour_start, from_station AS station, count(*) AS trips,
       avg(finite_duration) AS averageDuration
FROM ($logged_trips)
WHERE started IS NOT NULL
GROUP BY ALL
