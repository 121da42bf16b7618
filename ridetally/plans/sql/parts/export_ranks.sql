-- Each station's counts on each date of the export, and its two ranks on that date.
SELECT date, station, count(*) FILTER (side = 0) AS departures, count(*) FILTER (side = 1) AS arrivals,
       row_number() OVER (PARTITION BY date ORDER BY departures DESC, max(place) FILTER (side = 0)) AS departure_rank,
       row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, min(2 * place + side)) AS traffic_rank
FROM (SELECT date, place, unnest([from_station, to_station]) AS station, unnest([0, 1]) AS side
      FROM ($export_lines) WHERE length(date) = 10)
GROUP BY date, station
