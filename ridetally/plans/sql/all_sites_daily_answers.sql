SELECT date, (sum(sum(latest)) OVER (PARTITION BY date))::BIGINT AS tripsCount, station, sum(latest)::BIGINT AS trips,
       count(*) AS sites
FROM (SELECT date, station, arg_max(trips, place) AS latest FROM ($count_updates) GROUP BY site_id, date, station)
GROUP BY date, station
QUALIFY row_number() OVER (PARTITION BY date ORDER BY sum(latest) DESC, station) = 1
