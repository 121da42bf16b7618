WITH rides AS ($usable_rides), places AS (
    SELECT bike_no, destination AS station FROM rides
    QUALIFY row_number() OVER (PARTITION BY bike_no ORDER BY start_time DESC, record_id DESC) = 1
)
SELECT station, count(bike_no) AS bikes
FROM (SELECT DISTINCT unnest([origin, destination]) AS station FROM rides) LEFT JOIN places USING (station)
WHERE station IS NOT NULL GROUP BY station
