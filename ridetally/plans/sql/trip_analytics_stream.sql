SELECT topic, msg_key, averageDuration, trips, station, stations FROM ($final_values)
