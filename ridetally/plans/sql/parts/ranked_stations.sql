-- Each date's three stations with the most departures plus arrivals.
SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, min(moment))::INTEGER AS rank,
       station, count(*) AS trips
FROM ($logged_ends)
GROUP BY date, station
QUALIFY rank <= 3
