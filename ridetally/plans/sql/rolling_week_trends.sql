SELECT from_station AS station, date, count(*) OVER (PARTITION BY from_station, day) AS departures,
       count(*) OVER week AS week_departures, count(*) OVER fortnight - week_departures AS previous_week,
       avg(finite_duration) OVER week AS week_average
FROM ($export_lines)
WHERE day IS NOT NULL
WINDOW week AS (PARTITION BY from_station ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       fortnight AS (PARTITION BY from_station ORDER BY day RANGE INTERVAL 13 DAYS PRECEDING)
QUALIFY row_number() OVER (PARTITION BY from_station, day) = 1
