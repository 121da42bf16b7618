SELECT date, count(DISTINCT trip_id) + count(*) - count(trip_id) AS tripsCount,
       count(trip_id) - count(DISTINCT trip_id) AS repeats
FROM ($logged_trips)
GROUP BY date
