SELECT date, rank, station, trips FROM ($ranked_stations)
