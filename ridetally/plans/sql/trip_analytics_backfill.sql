SELECT date, averageDuration, tripsCount, station, trips, stations FROM ($daily_answers)
