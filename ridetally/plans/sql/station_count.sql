SELECT date || '|' || from_station AS key, count(*) AS count FROM ($logged_trips) GROUP BY date, from_station
