-- A station's count holds from one of its trip ends until the next.
WITH counted AS MATERIALIZED (
    SELECT *, count(*) OVER own AS trips, min(moment) OVER own AS first_seen,
           lead(moment, 1, 9223372036854775807) OVER own AS until
    FROM ($logged_ends)
    WINDOW own AS (PARTITION BY date, station ORDER BY moment)
)
SELECT now.partition_id, now.msg_offset, now.side, now.date,
       arg_min(held.station, (-held.trips, held.first_seen), 3) AS stations
FROM counted AS now
JOIN counted AS held ON held.date = now.date AND held.moment <= now.moment AND now.moment < held.until
GROUP BY ALL
