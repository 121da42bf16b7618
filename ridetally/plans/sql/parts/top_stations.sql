-- The names of each date's three busiest stations.
SELECT date, list(station ORDER BY rank) AS stations FROM ($ranked_stations) GROUP BY date
