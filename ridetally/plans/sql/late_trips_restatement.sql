WITH dated AS (
    SELECT *, arrived::DATE <= day AS on_time FROM ($logged_trips) WHERE day IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY date, from_station ORDER BY place) AS of_all,
           count(*) OVER (PARTITION BY date, from_station, on_time ORDER BY place) AS of_kind
    FROM dated
)
SELECT date, count(*) FILTER (on_time) AS on_time_trips, count(*) FILTER (NOT on_time) AS late_trips,
       avg(duration) FILTER (on_time) AS on_time_average, avg(duration) AS averageDuration,
       first(from_station ORDER BY of_kind DESC, place) FILTER (on_time) AS on_time_station,
       first(from_station ORDER BY of_all DESC, place) AS station
FROM counted
GROUP BY date
HAVING late_trips > 0
