-- The last value of every key in the five result topics.
WITH answers AS MATERIALIZED ($daily_answers)
SELECT 'avg-duration-topic-test3' AS topic, date AS msg_key, averageDuration FROM answers WHERE averageDuration NOT NULL
UNION ALL BY NAME
SELECT 'trips-count-topic' AS topic, date AS msg_key, tripsCount AS trips FROM answers WHERE tripsCount NOT NULL
UNION ALL BY NAME
SELECT 'station-count-topic' AS topic, date || '|' || from_station AS msg_key, count(*) AS trips
FROM ($logged_trips) GROUP BY date, from_station
UNION ALL BY NAME
SELECT 'popular-station-topic' AS topic, date AS msg_key, trips, station FROM answers WHERE station NOT NULL
UNION ALL BY NAME
SELECT 'top3-stations-topic' AS topic, date AS msg_key, stations FROM answers WHERE stations NOT NULL
