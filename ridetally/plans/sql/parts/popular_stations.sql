-- Each date's station with the most departures.
SELECT key_date AS date, from_key AS station, count(*) AS trips
FROM ($logged_trips)
GROUP BY key_date, from_key
QUALIFY row_number() OVER (PARTITION BY key_date ORDER BY count(*) DESC, max(place)) = 1
