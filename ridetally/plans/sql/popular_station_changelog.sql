WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY date, station ORDER BY moment) AS own FROM ($logged_ends) WHERE side = 0
), first_to_reach AS (
    SELECT date, own AS trips, arg_min(station, moment) AS leader FROM counted GROUP BY date, own
)
SELECT partition_id, msg_offset, date, leader AS station, trips,
       leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY date ORDER BY moment) AS new_leader
FROM (SELECT *, max(own) OVER (PARTITION BY date ORDER BY moment) AS trips FROM counted)
JOIN first_to_reach USING (date, trips)
