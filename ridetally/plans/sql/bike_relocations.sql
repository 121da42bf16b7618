WITH rides AS (
    SELECT * FROM ($usable_rides) QUALIFY record_id = max(record_id) OVER (PARTITION BY bike_no, start_time)
), pairs AS (
    SELECT bike_no, left(start_time, 10) AS date, origin AS brought_to,
           lag(destination) OVER (PARTITION BY bike_no ORDER BY start_time) AS taken_from
    FROM rides
)
SELECT date, taken_from, brought_to, count(*) AS relocations, count(DISTINCT bike_no) AS bikes
FROM pairs WHERE taken_from <> brought_to GROUP BY ALL
