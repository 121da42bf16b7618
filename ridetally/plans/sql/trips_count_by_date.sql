SELECT date, count(*) AS tripsCount FROM ($logged_trips) GROUP BY date
