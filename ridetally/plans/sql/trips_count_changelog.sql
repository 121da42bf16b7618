SELECT partition_id, msg_offset, date, count(*) OVER (PARTITION BY date ORDER BY place) AS tripsCount
FROM ($logged_trips)
