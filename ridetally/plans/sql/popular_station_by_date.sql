SELECT date, station, trips FROM ($popular_stations)
