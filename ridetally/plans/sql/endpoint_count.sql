SELECT date, station, count(*) FILTER (side = 0) AS departures, count(*) FILTER (side = 1) AS arrivals,
       count(*) AS count
FROM ($logged_ends)
GROUP BY date, station
