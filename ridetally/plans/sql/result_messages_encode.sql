SELECT topic, msg_key,
       CASE topic
           WHEN 'trips-count-topic' THEN json_object('date', msg_key, 'tripsCount', trips)::VARCHAR
           WHEN 'station-count-topic' THEN printf('%016X', trips)
           WHEN 'popular-station-topic' THEN json_object('date', msg_key, 'station', station, 'trips', trips)::VARCHAR
           WHEN 'top3-stations-topic' THEN json_object('date', msg_key, 'stations', stations)::VARCHAR
       END AS payload,
       averageDuration
FROM ($final_values)
