SELECT partition_id, msg_offset, date, avg(duration) OVER (PARTITION BY date ORDER BY place) AS averageDuration
FROM ($logged_trips)
WHERE duration IS NOT NULL
