SELECT line_id,
       json_object('trip_id', trip_id, 'start_time', start_time, 'end_time', end_time, 'tripduration', tripduration,
                   'from_station_name', from_station_name, 'to_station_name', to_station_name)::VARCHAR AS msg_value
FROM trips
