SELECT date, avg(duration) AS averageDuration FROM ($logged_trips) WHERE duration IS NOT NULL GROUP BY date
