SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, from_station, to_station)::INTEGER AS rank,
       from_station, to_station, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       avg(finite_duration) AS averageDuration
FROM (SELECT *, left(date, 7) AS month FROM ($export_lines))
WHERE day IS NOT NULL AND from_station_name IS NOT NULL AND to_station_name IS NOT NULL
GROUP BY month, from_station, to_station
QUALIFY rank <= 10
