SELECT site_id, topic, date, averageDuration, trips, station, stations FROM ($current_results)
