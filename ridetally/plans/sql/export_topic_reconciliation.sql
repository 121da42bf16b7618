WITH exported AS (
    SELECT left(start_time, 10) AS date, trip_id, count(*) AS lines
    FROM trips WHERE length(start_time) >= 10 GROUP BY ALL
), streamed AS (
    SELECT date, trip_id, count(*) AS messages FROM ($logged_trips) GROUP BY ALL
)
SELECT date, coalesce(sum(lines), 0)::BIGINT AS export_lines, coalesce(sum(messages), 0)::BIGINT AS topic_trips,
       count(trip_id) FILTER (lines > 0 AND messages > 0) AS ids_both,
       count(trip_id) FILTER (messages IS NULL) AS ids_only_export,
       count(trip_id) FILTER (lines IS NULL) AS ids_only_topic
FROM exported FULL JOIN streamed USING (date, trip_id)
GROUP BY date
