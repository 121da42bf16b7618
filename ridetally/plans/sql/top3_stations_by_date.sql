SELECT date, stations FROM ($top_stations)
