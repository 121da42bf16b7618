WITH RECURSIVE used AS (
    SELECT from_station_name AS origin, to_station_name AS destination
    FROM trips
    WHERE NOT regexp_full_match(origin, '(?i) *|null') AND NOT regexp_full_match(destination, '(?i) *|null')
), links AS (
    SELECT origin, destination FROM used UNION SELECT destination, origin FROM used
), reach(station, reached) AS (
    SELECT origin, origin FROM links
    UNION SELECT station, destination FROM reach JOIN links ON origin = reached
), members AS (
    SELECT station, min(reached) AS network, count(*) AS network_stations FROM reach GROUP BY station
)
SELECT station, network, network_stations, network_trips
FROM members
JOIN (SELECT network, count(*) AS network_trips FROM used JOIN members ON station = origin GROUP BY network)
USING (network)
