SELECT station, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals,
       rank() OVER (ORDER BY sum(departures + arrivals) DESC) AS rank, count(*) AS dates_active,
       count(*) FILTER (departure_rank = 1) AS dates_popular, count(*) FILTER (traffic_rank <= 3) AS dates_in_top3
FROM ($export_ranks)
GROUP BY station
