WITH winners AS (
    SELECT day, from_station AS station, count(*) AS trips
    FROM ($export_lines) WHERE day IS NOT NULL GROUP BY day, from_station
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, max(place)) = 1
), marked AS (
    SELECT *, (day - 1, station) IS DISTINCT FROM lag((day, station)) OVER (ORDER BY day) AS begins FROM winners
)
SELECT min(day)::VARCHAR AS first_date, max(day)::VARCHAR AS last_date, station, count(*) AS days,
       sum(trips)::BIGINT AS trips
FROM (SELECT *, count(*) FILTER (begins) OVER (ORDER BY day) AS streak FROM marked)
GROUP BY streak, station
