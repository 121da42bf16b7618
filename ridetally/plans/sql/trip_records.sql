SELECT partition_id, msg_offset, trip_id, date, start_time, end_time, duration, from_station, to_station
FROM ($logged_trips)
