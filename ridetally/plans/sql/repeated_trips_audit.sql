SELECT trip_id, count(*) AS messages,
       count(DISTINCT (start_time, end_time, tripduration, from_station_name, to_station_name)) AS versions,
       count(DISTINCT date) AS dates, (epoch_us(max(arrived)) - epoch_us(min(arrived))) // 1000000 AS span_seconds
FROM ($logged_trips)
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING count(*) > 1
