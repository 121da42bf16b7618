SELECT partition_id, msg_offset, date || '|' || from_station AS msg_key,
       count(*) OVER (PARTITION BY date, from_station ORDER BY place) AS count
FROM ($logged_trips)
