SELECT date || '|' || from_station AS msg_key, count(*) AS trips, printf('%016X', count(*)) AS value_hex
FROM ($logged_trips)
GROUP BY date, from_station
