-- The last readable record of every site, JSON result topic and date.
WITH members AS (
    SELECT *, $json_members FROM result_messages WHERE msg_key IS NOT NULL
), raw AS (
    SELECT *,
           CASE topic WHEN 'avg-duration-topic-test3' THEN written[list_position(names, 'averageDuration')] END AS mean,
           CASE topic WHEN 'trips-count-topic' THEN written[list_position(names, 'tripsCount')]
                      WHEN 'popular-station-topic' THEN written[list_position(names, 'trips')] END AS number,
           CASE topic WHEN 'popular-station-topic' THEN written[list_position(names, 'station')] END AS winner,
           CASE topic WHEN 'top3-stations-topic' THEN written[list_position(names, 'stations')] END AS podium
    FROM members
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(mean, '-?\d.*|"(NaN|-?Infinity)"') THEN trim(mean, '"')::DOUBLE
           END AS averageDuration,
           CASE WHEN regexp_full_match(number, '-?\d+') THEN try_cast(number AS BIGINT) END AS trips,
           CASE WHEN winner[1] = '"' THEN winner ->> '$$' END AS station,
           CASE WHEN regexp_full_match(podium, '$json_strings') THEN podium ->> '$$[*]' END AS stations
    FROM raw
)
SELECT site_id, topic, msg_key AS date, averageDuration, trips, station, stations
FROM typed
WHERE averageDuration NOT NULL OR stations NOT NULL
   OR (trips NOT NULL AND (topic = 'trips-count-topic' OR station NOT NULL))
QUALIFY row_number() OVER (
    PARTITION BY site_id, topic, msg_key ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC) = 1
