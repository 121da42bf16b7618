WITH accepted AS MATERIALIZED ($logged_trips), topics(topic, accepted, updates_each, distinct_keys) AS (
    SELECT 'avg-duration-topic-test3', count(*), 1, count(DISTINCT date) FROM accepted WHERE duration IS NOT NULL
    UNION ALL SELECT 'trips-count-topic', count(*), 1, count(DISTINCT date) FROM accepted
    UNION ALL SELECT 'station-count-topic', count(*), 1, count(DISTINCT date || '|' || from_station) FROM accepted
    UNION ALL SELECT 'popular-station-topic', count(*), 1, count(DISTINCT key_date) FROM accepted
    UNION ALL SELECT 'top3-stations-topic', count(*), 2, count(DISTINCT key_date) FROM accepted
)
SELECT topic, accepted, (SELECT count(*) FROM trip_messages) - accepted AS dropped, accepted * updates_each AS updates,
       distinct_keys
FROM topics
