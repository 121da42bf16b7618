WITH fields AS (
    SELECT *, written[list_position(names, field)] AS value
    FROM (SELECT *, unnest(list_distinct(names)) AS field
          FROM (SELECT make_timestamp(epoch_us(msg_time))::DATE AS arrived, $json_members FROM trip_messages))
)
SELECT field,
       CASE value[1] WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
                     WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
       count(*) AS messages, min(arrived)::VARCHAR AS first_seen, max(arrived)::VARCHAR AS last_seen,
       field IN ('trip_id', 'start_time', 'end_time', 'tripduration', 'from_station_name', 'to_station_name') AS known
FROM fields
GROUP BY ALL
