SELECT date, count(*) AS tripsCount, count(*) FILTER (counts) AS corrected_count,
       avg(duration) AS averageDuration, avg(duration) FILTER (counts) AS corrected_average
FROM (SELECT *, trip_id IS NULL OR place = max(place) OVER (PARTITION BY trip_id) AS counts FROM ($logged_trips))
GROUP BY date
