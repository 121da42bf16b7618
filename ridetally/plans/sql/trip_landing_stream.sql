SELECT date, count(*) AS trips, count(duration) AS with_duration, min(start_time) AS first_start,
       max(start_time) AS last_start
FROM ($logged_trips)
GROUP BY date
