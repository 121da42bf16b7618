WITH timed AS (
    SELECT *, isodow(started)::INTEGER AS weekday, hour(started)::INTEGER AS hour
    FROM ($export_lines) WHERE started IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY weekday, hour, from_station ORDER BY place) AS so_far,
           count(DISTINCT day) OVER (PARTITION BY weekday) AS days
    FROM timed
)
SELECT weekday, hour, count(*) AS trips, count(*) / max(days) AS trips_per_day, avg(finite_duration) AS averageDuration,
       first(from_station ORDER BY so_far DESC, place) AS station
FROM counted
GROUP BY weekday, hour
